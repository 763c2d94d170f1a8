"""Permutation importance and folds by group against plain Python versions, on rows made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from retention.operators.sampling import grouped_folds, hash_rank


class FirstPlusSecond:
    """Stands for a fitted model: its probability is the sum of two features, the third is ignored."""

    def transform(self, df):
        x = vector_to_array("features_vec")
        return df.withColumn("probability", array_to_vector(F.array(1 - x[0] - x[1], x[0] + x[1])))


def rows(spark, n=60):
    x = np.random.default_rng(3).random((n, 3)) / 2
    return spark.createDataFrame([(i, i % 3 % 2, v.tolist()) for i, v in enumerate(x)], "user_id long, is_churned int, features array<double>"), x


@pytest.mark.parametrize("units", [4096, 6])
def test_groups_stay_whole_and_folds_even(spark, units):
    rng = np.random.default_rng(1)
    names = [None, *[f"g{i}" for i in range(40)]]
    data = [(i, names[int(g)], int(rng.random() < 0.2)) for i, g in enumerate(rng.integers(0, 41, 1200))]
    df = spark.createDataFrame(data, "user_id long, country string, is_churned int")
    got = grouped_folds(df, "country", "is_churned", 42, 3, units).collect()
    assert sorted(r["user_id"] for r in got) == list(range(1200))
    assert len({(r["country"], r["fold"]) for r in got}) == 41
    sizes = Counter((r["fold"], r["is_churned"]) for r in got)
    totals = Counter(y for _, _, y in data)
    slack = 0.05 if units == 4096 else 0.25
    assert all(abs(sizes[f, y] / totals[y] - 1 / 3) < slack for f in range(3) for y in (0, 1))
    again = grouped_folds(df.repartition(5), "country", "is_churned", 42, 3, units).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
