"""Models predict in a session that has observed a query before, on rows made up for the tests."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from retention.operators import models as M
from retention.operators.woe import bin_table, woe_encode


@pytest.mark.parametrize("model", ["logistic", "forest"])
def test_predicts_after_an_observed_query(spark, model):
    seen = Observation()
    spark.range(5).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 5}
    rows = spark.createDataFrame([(i, int(i % 3 == 0), [float(i % 3), float(i % 7)]) for i in range(90)],
                                 "user_id long, is_churned int, features array<double>")
    _, found = M.fit_predict(model, rows, rows)
    assert all(r["pred"] == r["label"] for r in found.collect()) and found.count() == 90


def test_forest_on_weights_of_evidence_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}
    rows = spark.createDataFrame([(i, int(i % 3 == 0), "ab"[(i % 3 == 0) != (i % 10 == 0)]) for i in range(90)], "user_id long, is_churned int, kind string")
    encoded = woe_encode(rows, bin_table(rows, "is_churned", ["kind"]), ["kind"], keep=("user_id", "is_churned"), suffix="", numeric=set())
    vectors = encoded.select("user_id", "is_churned", F.array("kind").alias("features"))
    _, found = M.fit_predict("forest", vectors, vectors)
    # The kind misleads for every tenth row.
    assert sum(r["pred"] == r["label"] for r in found.collect()) == 81
