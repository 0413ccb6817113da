"""Corpus jobs, each applying one operator to a full table in a directory of Parquet tables.

Where an operator's output is as large as the corpus, the job reports counts and checksums instead,
which are enough to compare two runs or two tools.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from epipanel.llm import arrays
from epipanel.llm.byte_bpe import encode_texts
from epipanel.llm.decontamination import find_contamination
from epipanel.llm.jaccard import find_similar_components
from epipanel.llm.pieces import get_tokenizer_path
from epipanel.llm.pivot_search import PivotIndex, quantise
from epipanel.llm.substrings import remove_duplicate_substrings
from epipanel.llm.token_counts import count_tokens
from epipanel.llm.token_files import read_token_files, write_token_files
from epipanel.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from epipanel.llm.url_rules import ALLOW, BLOCK, evaluate_url_rules
from epipanel.session import create_small_dataframe
from epipanel.storage.workspace import scratch_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2

# Crawl URL filter rules, as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 20 or more words that occurred earlier, and hash the remaining words."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    remaining_text = coalesce("text", lit(""))
    normalised_text = trim(regexp_replace(remaining_text, r"\s{2,}|[\x09-\x0D]", " "))
    return remove_duplicate_substrings(docs, min_words=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def stored_token_ids(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token ids, then read back each document's offset and checksum."""
    path = output_dir or scratch_path(spark, "token-files")
    docs = read_table(spark, source_dir, "documents")
    write_token_files(
        docs,
        path,
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_files(spark, path).mapInArrow(_with_checksums, schema)


def _with_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, lengths = arrays.unpack_list_array(batch["ids"])
        ids = values.to_numpy().astype("<u4")
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(arrays.lengths_to_offsets(lengths))
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split used for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def load_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, source_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's toxicity, and flag those in the holdout split."""
    docs = read_table(spark, source_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity(docs, load_training_labels(spark, source_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's contaminated word count and benchmark items, by 10-gram overlap."""
    docs, items = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items, window_words=10).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def closest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 10 embeddings by inner product for each ``vec_id`` divisible by 100."""
    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(col("embedding")).alias("vector"))
    return PivotIndex.build(vectors).top_k(
        vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def byte_token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode each text with byte-level BPE, decode it, and hash the ids and the decoded text."""
    docs = read_table(spark, source_dir, "documents")
    return encode_texts(
        docs, get_tokenizer_path(BYTE_RANKS_FILE), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicates whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, source_dir, "documents")
    return find_similar_components(docs, shingle_words=4, similarity=0.85)


def unigram_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words and the tokens in their most likely segmentation."""
    return count_tokens(
        read_table(spark, source_dir, "documents"), get_tokenizer_path(PIECE_MODEL_FILE)
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate each page's URL against the crawl rules; pages that match no rule are allowed."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return evaluate_url_rules(read_table(spark, source_dir, "pages"), rules).drop("url")
