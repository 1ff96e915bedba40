"""Test model scoring on held-out data."""

from datetime import date

import pytest

from tallyward.operators import anomalies
from tallyward.operators.features import FEATURES, with_measures
from tests.support import read_json


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def test_anomaly_scores_rank_extreme_mismatch_above_large_mismatches(spark):
    df = spark.range(200).selectExpr(
        "id",
        "1000000 AS closing_amt",
        "CASE WHEN id = 0 THEN 1 WHEN id < 100 THEN 200 ELSE 0 END AS cashbook_amt",
        "0 AS transfer_amt",
        "0 AS counter_amt",
        "date(NULL) AS txn_date",
    )
    anomalies_df = anomalies.add_anomaly_scores(with_measures(df)).filter(
        "rarer_share < 0.4"
    )
    assert anomalies_df.select("id", "main_factor").collect() == [(0, "difference")]
