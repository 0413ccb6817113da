"""Cross-country models built on ``epipanel.plans.facts.country_facts``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, ln, pmod

from epipanel.functions.arithmetic import clamp
from epipanel.functions.predicates import all_not_null
from epipanel.operators.moments import (
    Scaling,
    cross_product_matrix,
    cross_products,
    is_singular,
    linear_combination,
    ridge_coefficients,
)
from epipanel.operators.neighbours import nearest_neighbours
from epipanel.session import create_small_dataframe
from epipanel.storage.workspace import checkpointed

REGRESSION_TERMS = [
    "ln_gdp_per_cap",
    "ln_population_density",
    "median_age_2018",
    "gini",
    "mortality_under5",
    "life_expectancy_difference",
]
INDEX_FEATURES = [
    "ln_gdp_per_cap",
    "median_age_2018",
    "gini",
    "mortality_under5",
    "life_expectancy_2015",
    "life_expectancy_difference",
]
PEER_FEATURES = [
    "ln_gdp_per_cap",
    "ln_population_density",
    "median_age_2018",
    "life_expectancy_2015",
]
GINI_FEATURES = [*PEER_FEATURES, "ln_mortality_under5", "life_expectancy_difference"]

# Floating-point tolerance for comparing eigenvalues and component weights.
_EPSILON = 1e-9
_GINI_MIDPOINT, _GINI_MAXIMUM = 50.0, 100.0


def fit_development_regression(facts: DataFrame) -> DataFrame:
    """Regress log incidence on the development indicators by ordinary least squares.

    Returns a coefficient and classical standard error per term. Both are null if too few countries
    have complete data or the terms are linearly dependent.
    """
    columns = [*REGRESSION_TERMS, "ln_incidence"]
    complete_rows = checkpointed(
        _with_log_features(facts).filter(all_not_null(*columns)).select(columns)
    )
    scaling = Scaling.fit(complete_rows, REGRESSION_TERMS)
    target_scaling = Scaling.fit(complete_rows, ["ln_incidence"])
    gram_matrix = cross_product_matrix(
        complete_rows,
        [lit(1.0), *scaling.standardised(), *target_scaling.standardised()],
    )
    terms = ["intercept", *REGRESSION_TERMS]
    xtx = gram_matrix[:-1, :-1]
    xty = gram_matrix[:-1, -1]
    total_ss = gram_matrix[-1, -1]
    coefficients = std_errors = [None] * len(terms)
    r_squared = None
    if scaling.rows > len(terms) and not is_singular(xtx):
        scaled_coefficients = np.linalg.solve(xtx, xty)
        residual_ss = max(total_ss - scaled_coefficients @ xty, 0.0)
        unscaling = scaling.to_own_units() * target_scaling.spreads[0]
        coefficients = unscaling @ scaled_coefficients
        coefficients[0] += target_scaling.means[0]
        variance = residual_ss / (scaling.rows - len(terms))
        std_errors = np.sqrt(
            variance * np.diag(unscaling @ np.linalg.solve(xtx, unscaling.T))
        )
        r_squared = 1 - residual_ss / total_ss if total_ss else None
    return create_small_dataframe(
        facts.sparkSession,
        [
            (*row, r_squared, scaling.rows)
            for row in zip(terms, coefficients, std_errors, strict=True)
        ],
        "term string, coefficient double, std_error double, r_squared double, countries bigint",
    )


def compute_development_index(facts: DataFrame) -> DataFrame:
    """Score countries on the first principal component of their standardised indicators.

    Countries with missing indicators are dropped. The sign is chosen so that GDP per capita has a
    positive weight. ``score`` and ``explained_share`` are null if the component is not unique.
    """
    complete_rows = checkpointed(
        _with_log_features(facts).filter(all_not_null(*INDEX_FEATURES))
    )
    features = Scaling.fit(complete_rows, INDEX_FEATURES).standardised()
    eigenvalues, eigenvectors = np.linalg.eigh(
        cross_product_matrix(complete_rows, features)
    )
    score = explained_share = lit(None).cast("double")
    if eigenvalues[-1] - eigenvalues[-2] > _EPSILON * eigenvalues[-1]:
        weights = eigenvectors[:, -1]
        first_nonzero_weight = weights[np.abs(weights) > _EPSILON][0]
        score = linear_combination(features, weights * np.sign(first_nonzero_weight))
        explained_share = lit(float(eigenvalues[-1] / eigenvalues.sum()))
    return complete_rows.select(
        "country",
        score.alias("score"),
        explained_share.alias("explained_share"),
        "incidence",
    )


def estimate_missing_gini(
    facts: DataFrame, num_folds: int = 10, penalty: float = 5.0
) -> DataFrame:
    """Estimate every country's Gini coefficient from its other indicators by ridge regression.

    Estimates are out-of-fold predictions, so a country's own value never leaks into its estimate
    and the difference between the two is an out-of-sample error. Folds are assigned by hashing the
    indicators, which keeps aliases of the same country in the same fold.
    """
    countries = checkpointed(_with_log_features(facts))
    with_folds = countries.withColumn(
        "fold", pmod(F.hash(*GINI_FEATURES), lit(num_folds))
    )
    scaled = Scaling.fit(countries, GINI_FEATURES).apply(with_folds)
    features = [lit(1.0), *map(col, GINI_FEATURES)]
    columns = [*features, col("gini") - _GINI_MIDPOINT]
    gram_matrices = np.zeros((num_folds, len(columns), len(columns)))
    training = scaled.filter(all_not_null("gini"))
    for fold, gram_matrix in (
        training.groupBy("fold").agg(cross_products(columns)).collect()
    ):
        gram_matrices[fold] = gram_matrix
    # The intercept is effectively unpenalised; its penalty matters only with no training data.
    penalties = [_EPSILON, *[penalty] * len(GINI_FEATURES)]
    models = [
        ridge_coefficients(
            np.delete(gram_matrices, fold, axis=0).sum(axis=0), penalties
        )
        for fold in range(num_folds)
    ]
    weights = [get(lit(by_fold.tolist()), "fold") for by_fold in np.transpose(models)]
    centred_estimate = sum(
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    estimate = clamp(centred_estimate + _GINI_MIDPOINT, 0.0, _GINI_MAXIMUM)
    predictions = scaled.select("country", "gini", estimate.alias("estimate"))
    return predictions.withColumn("gini_filled", coalesce("gini", "estimate"))


def find_peer_countries(facts: DataFrame, num_peers: int = 5) -> DataFrame:
    """Return each country's nearest neighbours on the standardised ``PEER_FEATURES``."""
    complete_rows = checkpointed(
        _with_log_features(facts).filter(all_not_null(*PEER_FEATURES))
    )
    vector = array(*Scaling.fit(complete_rows, PEER_FEATURES).standardised())
    points = complete_rows.select(col("country").alias("id"), vector.alias("vector"))
    pairs = nearest_neighbours(points, num_peers).withColumnsRenamed(
        {"id": "country", "neighbour": "peer", "rank": "peer_rank"}
    )
    rates = complete_rows.select("country", "incidence")
    return (
        pairs.join(rates, "country")
        .join(rates.toDF("peer", "peer_incidence"), "peer")
        .select(
            "country", "peer_rank", "peer", "distance", "incidence", "peer_incidence"
        )
    )


def _with_log_features(facts: DataFrame) -> DataFrame:
    """Add the natural logarithms of the skewed columns, null where a value isn't positive."""
    skewed_columns = [
        "incidence",
        "gdp_per_cap",
        "population_density",
        "mortality_under5",
    ]
    return facts.withColumns({f"ln_{name}": ln(name) for name in skewed_columns})
