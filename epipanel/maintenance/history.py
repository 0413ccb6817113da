"""Revision history and point-in-time queries for auditing and reproducing earlier reports."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, datediff, struct, to_date, when

from epipanel.functions.predicates import all_not_null
from epipanel.maintenance.revisions import (
    DAY,
    PRECEDENCE,
    valid_revisions,
    winning_revisions,
)
from epipanel.operators.ordering import (
    MAX_WINDOW_ROWS,
    has_large_group,
    with_place_and_neighbour,
)
from epipanel.plans.cases import COUNTRY_DAY, country_days


def build_version_history(
    feed: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return every version of each revised day with its validity interval (SCD Type 2).

    A revision that repeats the previous state creates no new version. The latest version of a day
    has a null ``valid_to``. If any day has more than ``max_window_rows`` revisions, days are split
    across multiple tasks.
    """
    revisions_df = valid_revisions(feed)
    apply_window = partial(
        with_place_and_neighbour,
        order=[col(name) for name in PRECEDENCE],
        by=DAY,
        split=has_large_group(revisions_df, DAY, max_window_rows),
    )
    state = struct("kind", "confirmed")
    lagged_df = apply_window(revisions_df.distinct(), state, offset=-1)
    changes_df = lagged_df.filter(~state.eqNullSafe(col("neighbour"))).select(
        revisions_df.columns
    )
    return apply_window(changes_df, col("revised_at"), offset=1).select(
        "country",
        "date",
        col("place").cast("int").alias("version"),
        "revision_id",
        "kind",
        "confirmed",
        col("revised_at").alias("valid_from"),
        col("neighbour").alias("valid_to"),
    )


def get_country_days_as_of(
    cases: DataFrame, feed: DataFrame, as_of_date: dt.date
) -> DataFrame:
    """Return country-days through ``as_of_date``, applying only revisions issued on or before it."""
    date_filter = col("date") <= as_of_date
    revisions_df = winning_revisions(
        feed.filter(date_filter & (to_date("revised_at") <= as_of_date))
    )
    case_count = when(all_not_null("revision_id"), col("confirmed")).otherwise(
        col("cases")
    )
    joined_df = country_days(cases.filter(date_filter)).join(
        revisions_df, COUNTRY_DAY, "full"
    )
    daily_df = joined_df.select(*COUNTRY_DAY, case_count.alias("cases"), "revision_id")
    return daily_df.filter(all_not_null("cases"))


def compute_revision_impact(daily_cases: DataFrame, feed: DataFrame) -> DataFrame:
    """Summarise how the effective revisions change each revised country's daily and total cases.

    A day counts as added, removed or changed when its case count is inserted, deleted or updated to
    a different value. The delay is the number of days from the report date to its effective
    revision.
    """
    is_revised = all_not_null("revision_id")
    old_count = col("cases")
    new_count = col("confirmed")
    impact_df = (
        daily_cases.join(winning_revisions(feed), ["country", "date"], "full")
        .groupBy("country")
        .agg(
            count_if(is_revised).alias("revised_days"),
            count_if(old_count.isNull() & new_count.isNotNull()).alias("added_days"),
            count_if(is_revised & old_count.isNotNull() & new_count.isNull()).alias(
                "removed_days"
            ),
            count_if(old_count != new_count).alias("changed_days"),
            F.sum(old_count).alias("total_before"),
            F.sum(when(is_revised, new_count).otherwise(old_count)).alias(
                "total_after"
            ),
            avg(datediff("revised_at", "date")).alias("mean_delay_days"),
        )
    )
    return impact_df.filter(col("revised_days") > 0)
