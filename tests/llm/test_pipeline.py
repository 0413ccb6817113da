"""End-to-end pipeline tests on a synthetic corpus with one injected case for each stage."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from epipanel.session import create_small_dataframe
from tests.llm.corpora import make_corpus, random_words
from tests.llm.test_byte_bpe import REFERENCE_ENCODING
from tests.llm.test_toxicity import make_labelled_rows, labels, text
from tests.support import assert_same_rows, stored_files


def write_tables(spark, folder, docs, label_rows, benchmark_rows):
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels(spark, label_rows).write.parquet(f"{folder}/labels.parquet")
    create_small_dataframe(
        spark, benchmark_rows, "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_applies_every_stage_and_resumes_on_rerun(spark, tmp_path):
    rng = random.Random(14)
    labelled = make_labelled_rows(rng)
    original, passage, question, unique_text = (
        " ".join(random_words(rng, n)) for n in (200, 55, 12, 300)
    )
    clean = [(n, body) for n, body, toxic in labelled if not toxic]
    clean += [
        (1000, original),
        (1001, f"{text(rng, 40_000)} {passage}"),
        (1002, None),
        (1003, " "),
    ]
    clean += [(None, "no id"), *[(1004, text(rng, 50))] * 2]
    injected = [
        (2000, original),
        (2001, f"{original} more"),
        (2002, f"{passage}\n{unique_text}"),
    ]
    injected += [(2003, passage), (2004, f"{text(rng, 90)} {question.upper()}")]
    docs = make_corpus(
        spark, clean + injected + [(n, body) for n, body, toxic in labelled if toxic]
    )
    label_rows = [(n, int(toxic)) for n, _, toxic in labelled]
    source_dir = write_tables(spark, tmp_path / "in", docs, label_rows, [(1, question)])

    output = str(tmp_path / "out")
    tokens = corpus_pipeline.run(spark, source_dir, output).collect()
    expected = [*clean, (2002, unique_text)]
    decoded = [(row.doc_id, REFERENCE_ENCODING.decode(row.ids)) for row in tokens]
    assert sorted(decoded, key=str) == sorted(
        ((n, body or "") for n, body in expected), key=str
    )
    decontaminated_df = spark.read.parquet(f"{output}/decontamination")
    assert (
        decontaminated_df.dtypes
        == spark.read.parquet(f"{source_dir}/documents.parquet").dtypes
    )
    assert_same_rows(
        decontaminated_df.select("doc_id", "text", "n_chars", "n_words"),
        [(n, body, body and len(body), "extra") for n, body in expected],
    )

    files = stored_files(output)
    assert corpus_pipeline.run(spark, source_dir, output).count() == len(tokens)
    assert stored_files(output) == files


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_empty_tables(spark, tmp_path, stage):
    source_dir = write_tables(spark, tmp_path, make_corpus(spark, []), [], [])
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    assert stage[1](spark, docs, source_dir).collect() == []


def test_rejects_existing_output_when_sources_change(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    docs = make_corpus(spark, [(1, "first")])
    output = str(tmp_path / "out")
    source_dir = write_tables(spark, tmp_path / "in", docs, [], [])
    assert corpus_pipeline.run(spark, source_dir, output).count() == 1
    files = stored_files(output)

    make_corpus(spark, [(2, "second")]).write.parquet(
        f"{source_dir}/documents.parquet", mode="append"
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, source_dir, output)
    assert stored_files(output) == files
