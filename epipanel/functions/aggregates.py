"""Aggregate expressions with well-defined handling of ties, nulls and constant input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, struct, try_divide, when


def latest_non_null(value: Column, time: Column) -> Column:
    """Return ``struct(time, value)`` for the latest row with a non-null value.

    Null times sort first, and ties on time resolve to the largest value. The expression can also
    be used over a window to forward-fill values.
    """
    return F.max(
        when(value.isNotNull(), struct(time.alias("time"), value.alias("value")))
    )


def argmax_label(label: Column, value: Column) -> Column:
    """Return the label of the row with the largest value, breaking ties by smallest label."""
    sort_key = struct((-value).alias("rank"), label.alias("label"))
    return F.min(when(value.isNotNull(), sort_key))["label"]


def weighted_count_unless(is_excluded: Column, weight: int) -> Column:
    """Sum ``weight`` over the rows where ``is_excluded`` is false or null."""
    return F.sum(when(is_excluded, 0).otherwise(weight))


def pearson_corr(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant.

    The built-in ``corr`` fails on constant input in ANSI mode.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
