"""How fits are spread over tasks, and which of them oversample, on rows made up for the tests."""

from pyspark.sql import functions as F

from retention.operators.models import stable_order


def test_fits_take_several_tasks(spark):
    rows = spark.range(50_000).select(F.col("id").alias("user_id"), F.array(F.col("id").cast("double")).alias("features"))
    ordered = stable_order(rows)
    assert ordered.rdd.getNumPartitions() == 3 and ordered.count() == 50_000
