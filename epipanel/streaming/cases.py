"""Flows over the case stream. Per-batch cost scales with batch size, not with total history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    lit,
    when,
)

from epipanel.analysis.series import HIGH_WEEKLY_INCIDENCE
from epipanel.functions.arithmetic import min_count_for_rate, per_million, percentage
from epipanel.functions.dates import DAYS_PER_WEEK, week_start
from epipanel.functions.predicates import all_not_null
from epipanel.operators.grouping import union_by_name
from epipanel.operators.joins import (
    with_merge_join_hint,
    prefilter,
    range_pruning_predicate,
)
from epipanel.operators.sizing import sized_shuffles
from epipanel.plans.enrichment import Enrichment
from epipanel.plans.panel import panel_table
from epipanel.storage.versioned import VersionedTable
from epipanel.streaming.repeats import deduplicate_stream
from epipanel.streaming.runner import Flow

_DAY_KEY = ["date", "country"]
_CASE_COLUMNS = [*_DAY_KEY, "confirmed"]
_TEST_COLUMNS = [*_DAY_KEY, "entity", "tests_performed"]


def panel_append(cases: DataFrame, enrichment: Enrichment, path: str) -> Flow:
    """Enrich incoming case rows and append them to the panel at ``path``."""
    table = panel_table(cases.sparkSession, path)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with sized_shuffles(batch_df.sparkSession, batch_df.count()):
            table.append(enrichment.narrowed_to(batch_df).apply(batch_df), label)

    return Flow(cases, table, "append", write_batch, stateful=False)


def country_totals(cases: DataFrame, path: str) -> Flow:
    """Maintain the distinct report count, total cases and latest date for each country."""
    totals = (
        deduplicate_stream(cases)
        .groupBy("country")
        .agg(
            count("*").alias("reports"),
            F.sum("confirmed").alias("confirmed_total"),
            F.max("date").alias("latest_date"),
        )
    )
    return Flow(totals, VersionedTable(cases.sparkSession, path, ["country"]))


def cases_with_tests(cases: DataFrame, tests: DataFrame, path: str) -> Flow:
    """Maintain a left join of case reports to test reports on date and country.

    Matches can arrive arbitrarily late, so every report must be retained. A stream-stream join
    would keep each row in its state stores. Instead, each batch is appended to an arrivals table
    under the output directory, and the join is recomputed from all arrivals for the batch's keys.
    """
    table = VersionedTable(cases.sparkSession, path, _DAY_KEY)
    arrivals = table.companion("arrivals", _DAY_KEY)
    if table.exists() and not arrivals.exists():
        raise FileExistsError(
            f"{table.folder.path} holds a table without its stream's arrivals"
        )
    is_case = all_not_null("confirmed")
    is_test = all_not_null("tests_performed")
    events = union_by_name([cases, tests]).filter(
        all_not_null(*_DAY_KEY) & (is_case | is_test)
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if label not in arrivals.labels():
            arrivals.append(batch_df.withColumn("batch", lit(label)), label)
        arrivals_df = arrivals.read()
        batch_keys = arrivals_df.filter(col("batch") == label).select(_DAY_KEY)
        with sized_shuffles(table.spark, batch_keys.count()):
            if table.exists():
                candidates = prefilter(
                    arrivals_df.filter(range_pruning_predicate(batch_keys)), batch_keys
                ).drop("batch")
                arrivals_df = candidates.distinct().join(
                    with_merge_join_hint(batch_keys.distinct()), _DAY_KEY, "left_semi"
                )
            case_reports = arrivals_df.filter(is_case).select(_CASE_COLUMNS).distinct()
            test_reports = arrivals_df.filter(is_test).select(_TEST_COLUMNS).distinct()
            joined_df = case_reports.join(
                with_merge_join_hint(test_reports), _DAY_KEY, "left"
            )
            positivity = percentage(col("confirmed"), col("tests_performed"))
            table.upsert(
                joined_df.withColumn("positivity_perc", positivity), label=label
            )

    return Flow(events, table, "append", write_batch, stateful=False)


def incidence_alerts(
    cases: DataFrame,
    populations: DataFrame,
    path: str,
    high_incidence: int = HIGH_WEEKLY_INCIDENCE,
) -> Flow:
    """Maintain alerts for dates when a country's 7-day cases per million rise to the threshold.

    The state for each week holds daily cases for that week and the previous one, which covers the
    rolling window of each of its dates. A report, however late, updates two weeks, whose alerts are
    then raised or cleared.
    """
    table = VersionedTable(cases.sparkSession, path, ["country", "alert_date"])
    monday = week_start("date")
    day_offset = datediff("date", "week")
    daily_cases = [
        F.sum(when(day_offset == day, col("confirmed")).otherwise(0))
        for day in range(-DAYS_PER_WEEK, DAYS_PER_WEEK)
    ]
    two_week_windows = (
        deduplicate_stream(
            cases.filter(all_not_null(*_CASE_COLUMNS) & (col("confirmed") != 0))
        )
        .withColumn("week", explode(array(monday, date_add(monday, DAYS_PER_WEEK))))
        .groupBy("country", "week")
        .agg(array(*daily_cases).alias("fortnight"))
    )

    def sum_seven_days(start_index: Column) -> Column:
        return sum(
            get("fortnight", start_index + offset) for offset in range(DAYS_PER_WEEK)
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        weekday = col("weekday")
        cases_7 = col("cases_7")
        population = col("population")
        rolling_totals = batch_df.withColumn(
            "weekday", explode(lit(list(range(DAYS_PER_WEEK))))
        ).select(
            "country",
            date_add("week", weekday).alias("alert_date"),
            sum_seven_days(weekday + 1).alias("cases_7"),
            sum_seven_days(weekday).alias("day_before"),
        )
        threshold = min_count_for_rate(high_incidence, population)
        alerts = (
            rolling_totals.join(populations, "country")
            .filter((cases_7 >= threshold) & (col("day_before") < threshold))
            .select(
                *table.key,
                cases_7,
                per_million(cases_7, population).alias("incidence_7"),
            )
        )
        table.upsert(alerts, rolling_totals, label)

    return Flow(two_week_windows, table, "update", write_batch)
