"""Test the corpus jobs on full tables against reference SQL or the tokenizer libraries."""

import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from epipanel.llm import queries
from epipanel.llm.pieces import get_tokenizer_path
from epipanel.specs import spec_sql
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.llm.test_byte_bpe import REFERENCE_ENCODING
from tests.llm.test_token_counts import counts
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
    ],
    "embeddings": [
        {"vec_id": -100},
        {"vec_id": -200, "embedding": [float("nan")] * 64},
    ],
    "pages": [{"page_id": -1}, {"page_id": -2, "url": "HTTP://X.Example.NET/en/?a#b"}],
    "benchmark": [{"item_id": -1}, {"item_id": -2, "text": "AND trailing!"}],
}


@pytest.fixture(scope="module")
def tables(small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        base_table = pq.read_table(f"{small}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, base_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def texts(tables):
    rows = collect_rows(
        pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"])
    )
    return {doc_id: text or "" for doc_id, text in sorted(rows)}


@pytest.mark.parametrize(
    "job",
    [
        queries.repeated_passages,
        queries.benchmark_overlap,
        queries.closest_embeddings,
        queries.near_copy_groups,
        queries.url_verdicts,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_sql_spec(spark, tables, job):
    with duckdb.connect() as connection:
        for name in EDGE_CASE_ROWS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
        assert_same_rows(
            job(spark, tables), pa.table(connection.sql(spec_sql(job.__name__)))
        )


def test_stored_token_ids_match_tokenizer(spark, tables, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2]
        for text in texts.values()
    ]
    checksums = [
        zlib.crc32(b"".join(n.to_bytes(4, "little") for n in tokens)) for tokens in ids
    ]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert_same_rows(queries.stored_token_ids(spark, tables), expected)


def test_byte_tokens_match_reference_encoding(spark, tables, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = REFERENCE_ENCODING.encode_ordinary(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_token_round_trip(spark, tables), expected)


def test_token_counts_match_per_word_segmentation(spark, tables, texts):
    expected = [(doc_id, *counts(text)) for doc_id, text in texts.items()]
    assert_same_rows(queries.unigram_token_counts(spark, tables), expected)
