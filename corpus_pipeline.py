"""Preprocessing pipeline that cleans a training corpus and encodes it as token ids.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns, regardless of name. Rows with null or blank text, a null id or other nulls pass every
filter, identical rows are treated identically, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from epipanel.llm.byte_bpe import encode_texts
from epipanel.llm.columns import named
from epipanel.llm.decontamination import drop_contaminated
from epipanel.llm.jaccard import drop_near_duplicates
from epipanel.llm.pieces import get_tokenizer_path
from epipanel.llm.queries import BYTE_RANKS_FILE, read_table, load_training_labels
from epipanel.llm.substrings import remove_duplicate_substrings
from epipanel.llm.toxicity import drop_toxic, fit_toxicity
from epipanel.storage.folders import Folder, fingerprint, write_atomically
from epipanel.storage.workspace import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    training_docs = read_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs, fit_toxicity(training_docs, load_training_labels(spark, sf_dir))
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingles, Jaccard 0.8), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 20 or more words, keeping the first occurrence.

    Documents that lose all words are dropped. ``n_chars``, if present, is updated for edited texts.
    """
    metadata = struct(*(named(name) for name in docs.columns if name != "text"))
    deduped = remove_duplicate_substrings(
        docs.select("doc_id", "text", metadata.alias("others")), min_words=20
    )
    is_modified = col("n_removed") > 0
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_modified, length).otherwise(columns["n_chars"])
    filtered = deduped.filter(~is_modified | (col("n_removed") < col("n_words")))
    return filtered.select([column.alias(name) for name, column in columns.items()])


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, byte-level BPE ``ids`` and ``n_tokens``; null text yields no tokens."""
    return encode_texts(docs, get_tokenizer_path(BYTE_RANKS_FILE)).withColumn(
        "n_tokens", size("ids")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("substring_dedup", without_repeats),
    ("decontamination", without_benchmark_text),
    ("byte_bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet.

    Writes are atomic, so an interrupted run can be resumed with the same ``output_dir``. That
    directory is tied to one input: if the source tables have changed, or it was populated by
    something else, the run raises ``FileExistsError`` without modifying anything.
    """
    output = Folder(spark, output_dir or scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    _claim_output_dir(output, Folder(spark, sf_dir))
    for name, stage in STAGES:
        if not (output / name).exists():
            write_atomically(stage(spark, docs, sf_dir), output / name)
        docs = spark.read.parquet((output / name).path)
    return docs


def _claim_output_dir(output: Folder, source: Folder) -> None:
    """Write an input fingerprint marker if ``output`` is empty; otherwise require a match."""
    tables = (
        source / f"{name}.parquet" for name in ("documents", "labels", "benchmark")
    )
    marker = f"_input-{fingerprint(tables)}"
    existing_names = output.names()
    if not existing_names:
        (output / marker).write_text("")
    elif marker not in existing_names:
        raise FileExistsError(
            f"{output.path} wasn't made from the tables now in {source.path}"
        )
