"""The feature, selection and model jobs on one shared matrix, against numpy over the same players."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from retention.plans import features, matrix


def test_approximate_statistics_are_close(spark, sf001):
    results = features.daily.unique_results(features.Tables(spark, sf001).match_results).toPandas()
    exact = results.groupby("log_dt")["user_id"].nunique()
    for r in features.approx_daily_players(spark, sf001).collect():
        assert r["players"] == pytest.approx(exact[r["log_dt"]], rel=0.03, abs=1)
    length = results.groupby("server")["seconds_played"]
    for r in features.approx_match_quantiles(spark, sf001).where("metric = 'seconds_played'").collect():
        assert r["value"] == pytest.approx(length.quantile(r["q"])[r["server"]], rel=0.02)
