"""Flows that consume the revision stream, whose rows may be late, duplicated or out of order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    minute,
    struct,
    to_date,
)

from epipanel.functions.predicates import all_not_null
from epipanel.maintenance.revisions import (
    DAY,
    PRECEDENCE,
    WITHDRAW,
    is_valid,
    quarantine_of,
    valid_revisions,
)
from epipanel.storage.versioned import VersionedTable
from epipanel.streaming.repeats import deduplicate_stream
from epipanel.streaming.runner import Flow

BURST_GAP_MINUTES = 30


def latest_revisions(stream: DataFrame, path: str) -> Flow:
    """Maintain the latest revision and the count of distinct valid revisions per revised day."""
    is_withdrawn = col("kind") == WITHDRAW
    latest_revision = F.max(
        struct(*PRECEDENCE, "confirmed", is_withdrawn.alias("withdrawn"))
    )
    latest_df = (
        deduplicate_stream(valid_revisions(stream), ["revision_id"])
        .groupBy(DAY)
        .agg(latest_revision.alias("winner"), count("*").alias("revisions"))
        .select(
            *DAY,
            "winner.revision_id",
            "winner.confirmed",
            "winner.withdrawn",
            "revisions",
        )
    )
    return Flow(latest_df, VersionedTable(stream.sparkSession, path, DAY))


def invalid_revisions(stream: DataFrame, main_table: VersionedTable) -> Flow:
    """Upsert deduplicated invalid revisions into the quarantine table of ``main_table``."""
    quarantine_table = quarantine_of(main_table)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        quarantine_table.upsert(batch_df.distinct(), label=label)

    return Flow(stream.filter(~is_valid()), quarantine_table, "append", write_batch)


def revision_bursts(
    stream: DataFrame, path: str, gap_minutes: int = BURST_GAP_MINUTES
) -> Flow:
    """Sessionize each country's revisions into bursts with gaps of at most ``gap_minutes``.

    Without a watermark, a session window has to emit every session in every micro-batch. Instead,
    new revisions are merged with the stored bursts of the affected countries, which also lets a late
    revision merge two existing bursts.
    """
    table = VersionedTable(stream.sparkSession, path, ["country"])

    def write_batch(batch_df: DataFrame, label: str) -> None:
        spans = _preaggregate_spans(batch_df, gap_minutes)
        if table.exists():
            affected_countries = batch_df.select("country").distinct()
            spans = spans.unionByName(
                table.read().join(affected_countries, "country", "left_semi")
            )
        table.upsert(_merge_spans(spans, gap_minutes), label=label)

    new_revisions = deduplicate_stream(
        stream.filter(all_not_null("country")), ["revision_id"]
    )
    return Flow(new_revisions, table, "append", write_batch)


def _preaggregate_spans(revisions: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate revisions into tumbling windows of ``gap_minutes``.

    A country's revisions in one window always belong to the same burst. This bounds the number of
    rows per country and day, regardless of revision volume.
    """
    revised_at = col("revised_at")
    spans = revisions.select(
        "country",
        revised_at.alias("first_at"),
        revised_at.alias("last_at"),
        lit(1).alias("revisions"),
        col("kind").eqNullSafe(WITHDRAW).cast("int").alias("withdrawals"),
        col("date").alias("oldest_date"),
    )
    minute_of_day = hour("first_at") * 60 + minute("first_at")
    return _aggregate_spans(
        spans, to_date("first_at"), floor(minute_of_day / gap_minutes)
    )


def _merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each country's spans that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy("country").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = col("first_at") > max_previous_end + lit(
        dt.timedelta(minutes=gap_minutes)
    )
    flagged_df = spans.withColumn("opens", is_new_burst)
    sessionized_df = flagged_df.withColumn("burst", count_if("opens").over(window))
    return _aggregate_spans(sessionized_df, col("burst"))


def _aggregate_spans(spans: DataFrame, *group_columns: Column) -> DataFrame:
    aggregations = {
        "first_at": F.min,
        "last_at": F.max,
        "revisions": F.sum,
        "withdrawals": F.sum,
        "oldest_date": F.min,
    }
    aggregated_df = spans.groupBy("country", *group_columns).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )
    return aggregated_df.select("country", *aggregations)
