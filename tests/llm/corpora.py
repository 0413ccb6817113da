"""Small corpora for the tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epipanel.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and trailing  ",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul 漢字かな 🙂🙂 e\u0301 \u0301x",
    "no\u00a0break\u2003em \u3000 wide\u0085\nnext\u2028 line\x1c\x1f end",
    "nul\x00byte, stop.Comma,dot... it's we'll 'S 12,345.67",
    "<|endoftext|> inside<|startoftext|>. <|ENDOFTEXT|> J\u030c",
    "a" * 3000,
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "id variant other marks repeats n_words n_removed start width hash words gram hit_words label "
    "size block row task shard ids counts score host rule verdict prefix digest text_hash a.b"
).split()


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Return a repartitioned document DataFrame with extra columns to test name collisions."""
    docs = create_small_dataframe(spark, rows, "doc_id long, text string")
    return with_clashing_columns(docs).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CLASHING_NAMES`` that is missing from ``df``."""
    return df.withColumns(
        {c: lit("extra") for c in CLASHING_NAMES if c not in df.columns}
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, count: int, vocab_size: int = 400) -> list[str]:
    """Return random words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy with some words replaced, inserted or deleted."""
    edited = list(words)
    for _ in range(num_edits):
        index = rng.randrange(max(len(edited), 1))
        edited[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return edited


def assign_ids(
    texts: Iterable[str | None], seed: int = 0
) -> list[tuple[int, str | None]]:
    """Assign unique IDs to texts in random order, including negative and very large values."""
    texts = list(texts)
    ids = random.Random(seed).sample(range(-5, len(texts)), len(texts))
    return [
        (n * 2**40 if n % 7 == 0 else n, text)
        for n, text in zip(ids, texts, strict=True)
    ]
