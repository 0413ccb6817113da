"""Test token file round trips and data skipping based on ORC metadata."""

import random
from itertools import accumulate
from pathlib import Path

import pytest
from pyarrow import orc
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from epipanel.llm.pieces import get_tokenizer_path
from epipanel.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, assign_ids, random_words
from tests.support import settings

WORD_TOKENIZER = get_tokenizer_path("word_bpe_49k.json")


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "name, by_word",
    [
        ("word_bpe_49k.json", True),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
def test_files_store_token_ids_in_order(spark, tmp_path, name, by_word):
    rng = random.Random(5)
    characters = " \n\u00a0\u0085\u2003\u0301\u030c.,'stlTJΣ×é漢1🙂"
    random_texts = ["".join(rng.choices(characters, k=60)) for _ in range(300)]
    rows = sorted(
        assign_ids([*EDGE_CASE_TEXTS, *random_texts, "A very long text. " * 20_000])
    )
    rows = [(None, "no id"), *rows, rows[-1]]
    path = str(tmp_path / "corpus")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    write_token_files(
        make_corpus(spark, rows), path, get_tokenizer_path(name), 2, by_word, shards=4
    )

    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, starts, ids)
    ]
    assert read_token_files(spark, path).orderBy("start").collect() == expected
    files = sorted(Path(path, "tokens").glob("part-*.orc"))
    assert [
        tokens for file in files for tokens in orc.read_table(file)["ids"].to_pylist()
    ] == ids


def test_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    rng = random.Random(6)
    path = str(tmp_path / "corpus")
    docs = make_corpus(
        spark, [(2 * n, " ".join(random_words(rng, 30))) for n in range(8000)]
    )
    write_token_files(
        docs, path, WORD_TOKENIZER, 2, True, shards=1, stripe_bytes=64 * 1024
    )
    (file,) = Path(path, "tokens").glob("part-*.orc")
    assert orc.ORCFile(file).nstripes > 3

    small_splits = {"spark.sql.files.maxPartitionBytes": "128k"}
    with settings(spark, small_splits | {"spark.sql.adaptive.enabled": "false"}):
        tokens_df = read_token_files(spark, path)
        assert tokens_df.select(spark_partition_id()).distinct().count() > 3
        assert 0 < count_scanned_rows(tokens_df.filter("doc_id = 9000")) <= 1000
        assert count_scanned_rows(tokens_df.filter("doc_id = 9001")) == 0


def test_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    path = str(tmp_path / "corpus")
    write_token_files(make_corpus(spark, []), path, WORD_TOKENIZER, 2)
    assert read_token_files(spark, path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(make_corpus(spark, []), path, WORD_TOKENIZER, 2)
