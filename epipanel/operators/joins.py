"""Join helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from epipanel.storage.workspace import checkpointed

Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# Keys are broadcast as a Bloom filter. Each sets a few bits in one of two million 64-bit words,
# whatever the length of the names behind it. Beyond so many keys the filter drops too few rows.
MAX_BROADCAST_KEYS = 32_000_000
_FILTER_WORDS, _BITS_PER_KEY = 2_000_000, 3


def inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on columns of the same name, keeping only the rows that match."""
    return left.join(right, list(keys))


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join on columns of the same name; the ``Join`` to use when no key is crowded."""
    return left.join(right, list(keys), "left")


def with_merge_join_hint(daily: DataFrame) -> DataFrame:
    """Make a join with this frame merge both sides; daily tables far outweigh their files."""
    return daily.hint("merge")


def left_join_skewed(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join an aggregated ``lookup`` to ``facts`` in which one key may hold many of the rows.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle, and an
    aggregate on the join key doesn't. Rebalancing the small side gives it that shuffle.
    """
    return facts.join(lookup.hint("rebalance"), list(keys), "left")


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    exact: Sequence[str] = (),
) -> DataFrame:
    """Join on columns of the same name with null matching null, keeping the left side's keys.

    In the keys named as ``exact`` null matches nothing, which lets a partitioning by them be used.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    matches = [
        col(key) == col(alias) if key in exact else col(key).eqNullSafe(col(alias))
        for key, alias in aliases.items()
    ]
    if condition is not None:
        matches.append(condition)
    return left.join(right.withColumnsRenamed(aliases), matches, how).drop(
        *aliases.values()
    )


def join_years(
    yearly: DataFrame,
    keys: Sequence[str],
    value: str,
    start: int,
    end: int,
    join: Join = left_join,
) -> DataFrame:
    """Return the rows of year ``start`` with ``<value>_<start>`` and ``<value>_<end>``.

    The years are matched by ``keys``. Repeated rows multiply, and a key that lacks the first year
    is absent even if it has the second.
    """
    earlier = yearly.filter(col("year") == start).drop("year")
    later = yearly.filter(col("year") == end).select(
        *keys, col(value).alias(f"{value}_{end}")
    )
    paired = join(earlier, later, keys)
    return paired.withColumnRenamed(value, f"{value}_{start}")


def range_pruning_predicate(wanted: DataFrame) -> Column:
    """Return a condition that all rows of ``wanted`` meet, by which a scan can skip blocks."""
    names, condition = wanted.columns, lit(True)
    ranges = wanted.agg(*(array(F.min(name), F.max(name)) for name in names)).first()
    for name, (lowest, highest) in zip(names, ranges, strict=True):
        condition &= col(name).isNull() | col(name).between(lowest, highest)
    return condition


def prefilter(
    frame: DataFrame, wanted: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Drop rows that can't match any row of ``wanted`` on its columns, if that needs no shuffle.

    This spares a later join or aggregate most of a large table when few keys are needed. Rows that
    match always stay, and so do all rows of a few other keys. With more than about ``max_keys``
    wanted keys nothing is broadcast, and the frame is returned whole.
    """
    return split_by_keys(frame, wanted, max_keys)[0]


def split_by_keys(
    frame: DataFrame, wanted: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that ``prefilter`` keeps and those that it drops."""
    key_hash = xxhash64(*wanted.columns)
    bits = lit(0).cast("long")
    for place in range(_BITS_PER_KEY):
        position = (
            shiftrightunsigned(key_hash, 58 - 6 * place).bitwiseAND(63).cast("int")
        )
        bits = bits.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))
    word = pmod(key_hash, lit(_FILTER_WORDS))
    words = checkpointed(
        wanted.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))
    )
    (set_bits,) = words.agg(F.sum(bit_count("_bits"))).first()
    if (set_bits or 0) > max_keys * _BITS_PER_KEY:
        return frame, frame.limit(0)
    filled = broadcast(words)
    found = (word == col("_word")) & (bits.bitwiseAND(bitwise_not("_bits")) == 0)
    return frame.join(filled, found, "left_semi"), frame.join(
        filled, found, "left_anti"
    )
