"""Test cross-country models against reference linear algebra on the full table."""

import numpy as np
import pandas as pd
import pytest

from epipanel.models import queries
from epipanel.plans.facts import INDICATORS
from epipanel.session import create_small_dataframe
from tests.support import spec_frame

MEASURES = ["incidence", *INDICATORS]


@pytest.fixture(scope="module")
def facts(medium):
    pdf = spec_frame("country_facts", medium).set_index("country").sort_index()
    log_measures = np.log(pdf[MEASURES].where(pdf[MEASURES] > 0))
    return pdf.join(log_measures.add_prefix("ln_"))


def to_spark_df(spark, pdf):
    rows = pdf[MEASURES].astype(object).where(pdf[MEASURES].notna(), None).itertuples()
    return create_small_dataframe(
        spark, rows, "country string, " + ", ".join(f"{m} double" for m in MEASURES)
    )


def to_pandas_by_country(df):
    return df.toPandas().set_index("country").sort_index()


def standardised(pdf):
    return (pdf - pdf.mean()) / pdf.std()


def test_empty_input_returns_no_rows(spark, empty):
    assert queries.peer_countries(spark, empty).isEmpty()
    assert queries.estimate_missing_gini(spark, empty).isEmpty()
