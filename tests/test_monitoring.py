"""Drift and outcome checks worked out by hand over made-up players."""

import datetime as dt

import pytest

from retention.plans.monitoring import drift, outcomes, weekly_importance


def test_drift_of_numbers_and_text(spark):
    rows = [(1, 0, 1.0, "M", None), (2, 1, 2.0, "M", None), (3, 0, 3.0, "F", 1), (4, 0, 4.0, "F", 1),
            (5, None, 3.0, "M", None), (6, None, 4.0, None, None)]
    wide = spark.createDataFrame(rows, "user_id long, is_churned int, level double, gender string, age int")
    got = {r["feature"]: tuple(r)[1:] for r in drift(wide).collect()}
    assert got == {"level": (0.0, 0.0, 0.5), "gender": (0.0, 0.5, 0.5), "age": (0.5, 1.0, None)}
    one_side = {r["feature"]: tuple(r)[1:] for r in drift(wide.filter("is_churned is not null")).collect()}
    assert one_side["level"] == (0.0, None, None)


def test_outcomes_count_any_login_in_the_next_thirty_days(spark):
    day = dt.date(2019, 10, 1)
    sample = spark.createDataFrame(
        [(i, None, day) for i in range(1, 6)] + [(1, None, day), (6, None, dt.date(2019, 11, 1)), (7, 1, day)],
        "user_id long, is_churned int, login_last_dt date")
    # Player 1 is back on the last day that counts, 2 a day too late, 3 was only seen before.
    seen = [(1, 30), (1, 30), (2, 31), (3, 0), (3, -5)]
    logins = spark.createDataFrame([(u, day + dt.timedelta(n)) for u, n in seen], "user_id long, log_dt date")
    scores = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 0), (5, 0), (6, 1)], "user_id long, is_churned int")
    got = outcomes(sample, logins, scores).first().asDict()
    assert [got[c] for c in ("players", "churned", "flagged", "hits")] == [5, 4, 3, 2]
    assert (got["precision"], got["recall"], got["f1"]) == pytest.approx((2 / 3, 0.5, 4 / 7)) and got["accepted"]
    none = outcomes(sample.limit(0), logins, scores).first()
    assert tuple(none) == (0, 0, 0, 0, 0.0, 0.0, 0.0, False)


def test_importance_by_week_follows_the_planted_feature(spark):
    # Made up: the first feature tells who churns, the second is constant.
    days = [dt.date(2019, 9, 1), dt.date(2019, 9, 8)]
    rows = [(i, int(i % 4 == 0), [float(i % 4 == 0), 1.0], days[i // 60]) for i in range(120)]
    players = spark.createDataFrame(rows, "user_id long, is_churned int, features array<double>, week_start date")
    small = {"n_estimators": 2, "colsample_bytree": 1.0}
    got = {(r["week_start"], r["feature"]): tuple(r)[2:] for r in
           weekly_importance(players, ["signal", "constant"], params=small).collect()}
    assert set(got) == {(day, name) for day in days for name in ("signal", "constant")}
    for day in days:
        assert got[day, "constant"] == (60, 1.0, 0.0, 0.0)
        assert got[day, "signal"][:2] == (60, 1.0) and got[day, "signal"][2] > 0.1
    with pytest.raises(ValueError, match="one anchor week"):
        weekly_importance(players.filter("user_id < 60"), ["signal", "constant"])
