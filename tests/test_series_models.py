"""Test daily time series models using brute force, synthetic ground truth and holdout accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, when

from epipanel.models import curves, effects, forecasts, queries, rates
from epipanel.models.waves import fit_wave_curves
from epipanel.plans.cases import country_days
from epipanel.plans.facts import days_with_weather
from epipanel.session import create_small_dataframe
from epipanel.sources.catalog import Sources
from tests.support import assert_same_rows, day, spec_frame

DAILY_CASES_SCHEMA = "country string, date date, cases bigint"
RATE_FACTS_SCHEMA = (
    "cases bigint, population bigint, weekend int, season int,"
    " avg_temp double, max_gust double, humidity double, hours_rain bigint"
)


def load_case_curves(source_dir, freq):
    daily_pdf = spec_frame("country_days", source_dir)
    periods = pd.to_datetime(daily_pdf.date).dt.to_period(freq)
    curves_pdf = (
        daily_pdf.cases.clip(lower=0)
        .groupby([daily_pdf.country, periods])
        .sum()
        .unstack(fill_value=0)
    )
    return curves_pdf[curves_pdf.sum(axis=1) >= 1000]


@pytest.mark.parametrize("max_dense_dates", [1000, 0])
def test_effects_solve_least_squares_per_connected_component(spark, max_dense_dates):
    day_offsets = {
        "A": [0, 1],
        "B": [1, 2],
        "C": [0, 2, 3],
        "Apart": [50, 51],
        "Lone": [90],
        "Once": [3],
    }
    rng = np.random.default_rng(4)
    rows = [
        (name, day(n), int(rng.integers(900)))
        for name, offsets in day_offsets.items()
        for n in offsets
    ]
    ignored_rows = [("A", day(2), -5), ("Unknown", day(0), 8)]
    result_pdf = effects.fit_country_and_day_effects(
        create_small_dataframe(spark, rows + ignored_rows, DAILY_CASES_SCHEMA),
        create_small_dataframe(
            spark,
            [(name, 10**6) for name in day_offsets],
            "country string, population bigint",
        ),
        max_dense_dates,
    ).toPandas()
    log_effects = np.log(result_pdf.set_index("label").factor)
    observed_pdf = pd.DataFrame(rows, columns=["country", "date", "cases"]).astype(
        {"date": str}
    )
    residuals = (
        np.log1p(observed_pdf.cases)
        - observed_pdf.country.map(log_effects)
        - observed_pdf.date.map(log_effects)
    )
    for kind in ("country", "date"):
        counts = result_pdf[result_pdf.kind == kind].set_index("label").observations
        assert counts.to_dict() == observed_pdf[kind].value_counts().to_dict()
        np.testing.assert_allclose(
            residuals.groupby(observed_pdf[kind]).mean(), 0, atol=1e-9
        )
    for component in ([0, 1, 2, 3], [50, 51], [90]):
        assert log_effects[[str(day(n)) for n in component]].sum() == pytest.approx(
            0, abs=1e-9
        )


def test_effects_have_zero_mean_residual_per_country_and_date(spark, medium):
    result_pdf = queries.country_and_day_effects(spark, medium).toPandas()
    log_effects = np.log(result_pdf.set_index(["kind", "label"]).factor)
    observed_pdf = (
        spec_frame("country_day_facts", medium)
        .query("incidence >= 0")
        .astype({"date": str})
    )
    fitted = observed_pdf.country.map(log_effects["country"]) + observed_pdf.date.map(
        log_effects["date"]
    )
    residuals = np.log1p(observed_pdf.incidence) - fitted
    for kind in ("country", "date"):
        np.testing.assert_allclose(
            residuals.groupby(observed_pdf[kind]).mean(), 0, atol=1e-9
        )
    assert log_effects["date"].sum() == pytest.approx(0, abs=1e-9)


def test_rate_model_solves_likelihood_equations(spark, medium):
    daily_pdf = spec_frame("country_day_facts", medium).query("cases >= 0")
    daily_pdf = daily_pdf.dropna(
        subset=["population", "avg_temp", "max_gust", "humidity"]
    )
    season_dummies = {
        f"season_{season}": daily_pdf.season == season for season in (1, 2, 3)
    }
    result_pdf = queries.daily_case_rate_model(spark, medium).toPandas()
    design_matrix = daily_pdf.assign(
        intercept=1, wet=daily_pdf.hours_rain > 0, **season_dummies
    )[result_pdf.term].astype(float)
    expected = (
        daily_pdf.population
        / 1e6
        * np.exp(design_matrix @ np.log(result_pdf.rate_ratio.to_numpy()))
    )
    assert len(result_pdf) == 9 and set(result_pdf.observations) == {len(daily_pdf)}
    np.testing.assert_allclose(
        design_matrix.T @ expected, design_matrix.T @ daily_pdf.cases, rtol=1e-9
    )


@pytest.mark.parametrize(
    "fault", ["no rows", "missing season", "silent season", "silent base season"]
)
def test_rate_model_returns_nulls_without_finite_fit(spark, fault):
    rng = np.random.default_rng(8)
    rows = []
    for _ in range(0 if fault == "no rows" else 120):
        weekend, wet, season = rng.integers(
            [2, 2, 3 if fault == "missing season" else 4]
        )
        has_no_cases = season == {"silent season": 2, "silent base season": 0}.get(
            fault
        )
        count = 0 if has_no_cases else rng.poisson(9)
        rows.append((count, 10**6, weekend, season, *rng.uniform(0, 40, 3), 3 * wet))
    result_rows = rates.daily_case_rate_model(
        create_small_dataframe(spark, rows, RATE_FACTS_SCHEMA)
    ).collect()
    assert [row[1:] for row in result_rows] == [(None, len(rows))] * 9


def test_rate_model_raises_if_not_converged_within_max_passes(spark, small):
    with pytest.raises(RuntimeError, match="didn't converge"):
        rates.daily_case_rate_model(
            days_with_weather(Sources(spark, small)), max_passes=2
        )


def test_overlapping_waves_are_recovered(spark):
    true_waves = [(80, 20.0, 500.0), (150, 25.0, 1200.0)]
    offsets = np.arange(280)
    series = sum(
        height * np.exp(-(((offsets - peak) / width) ** 2) / 2)
        for peak, width, height in true_waves
    )
    counts = np.random.default_rng(6).poisson(series + 20)
    rows = [("Two", day(int(n)), counts[n]) for n in offsets if n % 11]
    rows += [("Two", day(110), 20000), ("Two", day(165), -3000)]
    rows += [("None", day(n), -n % 2 - 1) for n in range(90)] + [("Brief", day(0), 50)]
    rows += [("Flat", day(n), 40) for n in range(90)]
    fits = (
        fit_wave_curves(create_small_dataframe(spark, rows, DAILY_CASES_SCHEMA))
        .orderBy("wave")
        .collect()
    )
    expected_statuses = {
        "Two": "fitted",
        "None": "flat",
        "Flat": "flat",
        "Brief": "too short",
    }
    assert {fit.country: fit.status for fit in fits} == expected_statuses
    waves = [fit for fit in fits if fit.wave]
    assert [(wave.country, wave.wave) for wave in waves] == [("Two", 1), ("Two", 2)]
    for wave, (peak, width, height) in zip(waves, true_waves, strict=True):
        assert abs((wave.peak_date - day(peak)).days) <= 1
        assert (wave.width_days, wave.peak_cases) == pytest.approx(
            (width, height), rel=0.05
        )
    assert sum(wave.size for wave in waves) == pytest.approx(series.sum(), rel=0.02)
    assert waves[0].background_cases == pytest.approx(20, rel=0.1)


@pytest.mark.parametrize("length", [35, 91, 480])
def test_stationary_noise_is_classified_as_flat(spark, length):
    counts = np.random.default_rng(7).poisson([[3], [40], [5000]] * 40, (120, length))
    rows = [(f"C{i}", day(n), count) for (i, n), count in np.ndenumerate(counts)]
    fits_pdf = fit_wave_curves(
        create_small_dataframe(spark, rows, DAILY_CASES_SCHEMA)
    ).toPandas()
    assert (fits_pdf.status == "flat").sum() >= 0.95 * len(counts)


def test_wave_fits_explain_noisy_series(spark, medium):
    fits_by_country = (
        queries.fit_wave_curves(spark, medium).toPandas().groupby("country")
    )
    active_weeks = (load_case_curves(medium, "W") > 0).sum(axis=1)
    assert set(active_weeks[active_weeks > 3].index) <= set(fits_by_country.groups)
    assert set(spec_frame("country_days", medium).country) == set(
        fits_by_country.groups
    )
    assert fits_by_country.explained_share.first().median() > 0.9


def test_forecast_beats_naive_baseline_without_data_leakage(spark, medium):
    result_df = queries.forecast_daily_cases(spark, medium)
    result_pdf = result_df.toPandas()
    daily_pdf = spec_frame("country_days", medium).sort_values("date")
    daily_pdf["cases"] = daily_pdf.cases.clip(lower=0)
    is_train = daily_pdf.date <= forecasts.LAST_KNOWN_DAY
    expected_pdf = daily_pdf[~is_train].merge(
        daily_pdf[is_train].groupby("country").cases.last(), on="country"
    )
    assert_same_rows(result_df.drop("predicted"), expected_pdf.itertuples(index=False))
    errors = (
        np.log1p(result_pdf[["predicted", "baseline"]])
        .sub(np.log1p(result_pdf.actual), axis=0)
        .abs()
    )
    assert result_pdf.predicted.between(0, 1e12).all()
    assert errors.predicted.mean() < 0.6 * errors.baseline.mean()

    after_cutoff = col("date") > forecasts.LAST_KNOWN_DAY
    perturbed_df = country_days(Sources(spark, medium).cases).withColumn(
        "cases", when(after_cutoff, 10**6).otherwise(col("cases"))
    )
    assert_same_rows(
        forecasts.forecast_daily_cases(perturbed_df).drop("actual"),
        result_df.drop("actual"),
    )


def test_forecast_trains_on_full_history(spark, small):
    def sum_predictions(df):
        return forecasts.forecast_daily_cases(df).agg(F.sum("predicted")).first()[0]

    daily_df = country_days(Sources(spark, small).cases)
    in_summer = col("date").between(day(90), day(150))
    perturbed_cases = when(in_summer, dayofmonth("date")).otherwise(col("cases"))
    totals = [
        sum_predictions(daily_df),
        sum_predictions(daily_df.withColumn("cases", perturbed_cases)),
    ]
    assert totals[0] != pytest.approx(totals[1], rel=1e-3)


def test_forecast_falls_back_to_last_count_after_long_reporting_gap(spark):
    rows = [("Silent", day(0), 7), ("Silent", day(401), -3), ("Silent", day(415), 1)]
    rows.append(("New", day(402), 9))
    result_df = forecasts.forecast_daily_cases(
        create_small_dataframe(spark, rows, DAILY_CASES_SCHEMA), last_known=day(400)
    )
    assert_same_rows(result_df, [("Silent", day(401), 0, 7, 7.0)])


def test_surge_scores_have_high_holdout_auc_without_data_leakage(spark, medium):
    result_df = queries.predict_case_surge(spark, medium)
    next_week_pdf = spec_frame("weekly_growth", medium).query("previous_cases >= 50")
    expected = [
        (
            country,
            week_start - pd.Timedelta(weeks=1),
            prev_cases,
            cases * 5 > prev_cases * 6,
        )
        for country, week_start, _, cases, prev_cases, *_ in next_week_pdf.itertuples(
            index=False
        )
        if week_start > forecasts.FIRST_SCORED_WEEK
    ]
    assert_same_rows(result_df.drop("score"), expected)
    result_pdf = result_df.toPandas()
    pos_scores = result_pdf.score[result_pdf.surged].to_numpy()
    neg_scores = result_pdf.score[~result_pdf.surged].to_numpy()
    assert result_pdf.score.between(0, 1).all()
    assert (pos_scores[:, None] > neg_scores).mean() > 0.8

    cutoff = day(7 * 53)
    perturbed_df = country_days(Sources(spark, medium).cases).withColumn(
        "cases", when(col("date") >= cutoff, 10**6).otherwise(col("cases"))
    )
    before_cutoff = col("week_start") < cutoff
    rescored_df = forecasts.predict_case_surge(perturbed_df).where(before_cutoff)
    assert_same_rows(
        rescored_df.drop("surged"), result_df.where(before_cutoff).drop("surged")
    )


def test_surge_requires_growth_above_20_percent_and_is_scored_without_history(spark):
    rows = [
        ("A", day(7 * week), count) for week, count in enumerate([50, 60, 73, 49, 500])
    ]
    result_df = forecasts.predict_case_surge(
        create_small_dataframe(spark, rows, DAILY_CASES_SCHEMA), first_scored=day(0)
    )
    expected = [(50, False, 0.5), (60, True, 0.5), (73, False, 0.5)]
    assert_same_rows(result_df.select("cases", "surged", "score"), expected)


def test_similar_curves_have_exact_cosine_similarity_and_high_recall(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    curves_pdf = load_case_curves(source_dir, "W")
    unit_vectors = curves_pdf.to_numpy() / np.linalg.norm(
        curves_pdf, axis=1, keepdims=True
    )
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)
    result_pdf = queries.similar_case_curves(spark, source_dir).toPandas()
    result_pdf = result_pdf.sort_values(
        ["country", "similarity", "neighbour"], ascending=[True, False, True]
    )
    country_idx = curves_pdf.index.get_indexer(result_pdf.country)
    neighbour_idx = curves_pdf.index.get_indexer(result_pdf.neighbour)
    assert list(result_pdf.neighbour_rank) == [1, 2, 3] * len(curves_pdf)
    np.testing.assert_allclose(
        result_pdf.similarity, similarities[country_idx, neighbour_idx], atol=1e-12
    )
    assert (
        similarities[country_idx, neighbour_idx]
        >= np.sort(similarities)[country_idx, -3]
    ).mean() > 0.98


@pytest.mark.parametrize("dataset", ["medium", "awkward"])
def test_clusters_converge_with_low_inertia(spark, request, dataset):
    source_dir = request.getfixturevalue(dataset)
    curves_pdf = load_case_curves(source_dir, "M")
    shares = curves_pdf.div(curves_pdf.sum(axis=1), axis=0)
    result_pdf = queries.cluster_case_curves(spark, source_dir).toPandas()
    result_pdf = result_pdf.set_index("country").sort_index()
    centroids = shares.groupby(result_pdf.cluster).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result_pdf.total_cases.to_dict() == curves_pdf.sum(axis=1).to_dict()
    assert list(centroids.index) == list(range(6))
    assigned_distances = distances[range(len(result_pdf)), result_pdf.cluster]
    np.testing.assert_allclose(result_pdf.distance, assigned_distances, atol=1e-12)
    assert (distances.argmin(axis=1) == result_pdf.cluster).mean() >= 0.99
    assert (result_pdf.distance**2).sum() < 0.55 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("different", [1, 4, 6])
def test_up_to_k_distinct_curves_get_separate_clusters(spark, different):
    curve_ids = [0] * 200 + list(range(different))
    rows = [(f"C{i}", day(0), 10**6) for i in range(len(curve_ids))]
    rows += [(f"C{i}", day(40), 10**curve_id) for i, curve_id in enumerate(curve_ids)]
    result_pdf = curves.cluster_case_curves(
        create_small_dataframe(spark, rows, DAILY_CASES_SCHEMA)
    ).toPandas()
    assert (
        result_pdf.cluster.nunique() == different
        and result_pdf.cluster.between(0, 5).all()
    )
    assert result_pdf.distance.max() < 1e-12


@pytest.mark.parametrize(
    "job",
    [
        queries.fit_wave_curves,
        queries.country_and_day_effects,
        queries.forecast_daily_cases,
        queries.predict_case_surge,
        queries.similar_case_curves,
        queries.cluster_case_curves,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
