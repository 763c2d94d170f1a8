"""Worked cases: small hand-built inputs with expected values derived by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from retention.operators import cohort as C
from retention.operators import woe as W
from retention.operators.features import Source, interval_means, intervals_from_span, weekly_intervals

D = dt.date


def test_interval_means_offsets_and_buckets(spark):
    # Players a=1 and b=2 share an anchor; b has no logs; c=3 has logs but is outside the cohort.
    anchors = spark.createDataFrame([(1, D(2019, 9, 30)), (2, D(2019, 9, 30))], "user_id long, login_last_dt date")
    pays = [(D(2019, 10, 1), 1, 5.0), (D(2019, 9, 30), 1, 10.0), (D(2019, 9, 29), 1, None),
            (D(2019, 9, 24), 1, 20.0), (D(2019, 9, 23), 1, 40.0), (D(2019, 9, 3), 1, 7.0),
            (D(2019, 9, 2), 1, 9.0), (D(2019, 9, 2), 1, 9.0), (D(2019, 9, 20), 3, 100.0)]
    logs = spark.createDataFrame(pays, "log_dt date, user_id long, pay_amt double")
    out = interval_means([Source("payments", logs, ("pay_amt",))], anchors, weekly_intervals())
    rows = {r["user_id"]: r for r in out.collect()}
    assert set(rows) == {1}
    a = rows[1]
    assert (a["pay_amt_less"], a["pay_amt_1"], a["pay_amt_2"], a["pay_amt_3"], a["pay_amt_4"], a["pay_amt_more"]) == \
        (5.0, 15.0, 40.0, None, 7.0, 9.0)


def test_automatic_intervals():
    assert intervals_from_span(30, 4) == [(1, 8), (9, 16), (17, 24), (25, 32)]
    assert intervals_from_span(8, 4) == [(1, 3), (4, 6), (7, 9)]
    with pytest.raises(ValueError):
        intervals_from_span(3, 4)


def test_labelled_cohort_rules(spark):
    t = dt.datetime
    accounts = spark.createDataFrame([
        (1, 1234, t(2019, 1, 1), t(2019, 1, 1), t(2019, 9, 1)),    # churned on the window start
        (2, 1234, t(2019, 1, 1), t(2019, 1, 1), t(2019, 10, 1)),   # end is exclusive
        (3, 1234, t(2019, 8, 1), t(2019, 8, 1), t(2019, 11, 1)),   # retained
        (4, 1234, t(2019, 8, 2), t(2019, 8, 2), t(2019, 11, 1)),   # first-login guard is strict
        (5, 1234, t(2019, 8, 1), t(2019, 8, 1), t(2019, 10, 31)),  # last-login guard is strict
        (6, 1234, t(2019, 1, 1), t(2019, 1, 1), t(2019, 9, 15)),   # never paid
        (7, 1234, t(2019, 1, 1), t(2019, 1, 1), t(2019, 9, 15)),   # no snapshot on the anchor
        (8, 77, t(2019, 1, 1), t(2019, 1, 1), t(2019, 9, 15)),     # another game
    ], "user_id long, project_id int, register_ts timestamp_ntz, login_first_ts timestamp_ntz, login_last_ts timestamp_ntz")
    days = [D(2019, 9, 1) + dt.timedelta(days=i) for i in range(30)]
    snaps = spark.createDataFrame([(d, u, 10) for u in (1, 2, 3, 4, 5, 6, 8) for d in days],
                                  "snap_dt date, user_id long, level int")
    pays = spark.createDataFrame([
        (D(2019, 9, 1), 1, 10, 10.0, 1), (D(2019, 9, 2), 1, 10, 5.0, 1), (D(2019, 8, 1), 2, 10, 10.0, 1),
        (D(2019, 8, 15), 3, 20, 7.0, 1), (D(2019, 8, 15), 4, 20, 7.0, 1), (D(2019, 8, 15), 5, 20, 7.0, 1),
        (D(2019, 8, 1), 7, 10, 3.0, 1), (D(2019, 8, 1), 3, 40, 99.0, 1),
    ], "log_dt date, user_id long, project_id int, pay_amt double, trans_amt int")
    out = {r["user_id"]: r for r in C.labelled_cohort(accounts, snaps, pays, "2019-09-01", "2019-10-01").collect()}
    assert set(out) == {1, 3}
    assert (out[1]["is_churned"], out[1]["login_last_dt"], out[1]["donate_total"]) == (1, D(2019, 9, 1), 10.0)
    assert out[3]["is_churned"] == 0 and out[3]["donate_total"] == 7.0
    assert D(2019, 9, 1) <= out[3]["login_last_dt"] < D(2019, 10, 1)
    keep = C.labelled_cohort(accounts, snaps, pays, "2019-09-01", "2019-10-01", payers_only=False)
    assert {r["user_id"]: r["donate_total"] for r in keep.collect()}[6] == 0.0


def _bins(df):
    return sorted(df.collect(), key=lambda r: (r["MIN_VALUE"] is None, r["MIN_VALUE"] or 0, r["CATEGORY"] or ""))


def test_categorical_woe(spark):
    rows = [("A", 1)] + [("A", 0)] * 5 + [("B", 1)] * 3 + [("B", 0)] * 3 + [(None, 1)] * 2
    df = spark.createDataFrame(rows, "x string, y int")
    out = {r["CATEGORY"]: r for r in W.categorical_bins(df, "y", ["x"]).collect()}
    assert out["A"]["WOE"] == pytest.approx(-1.321756, abs=1e-6)
    assert out["B"]["WOE"] == pytest.approx(0.287682, abs=1e-6)
    assert out[None]["WOE"] == 0.0
    assert all(r["IV"] == pytest.approx(0.641765, abs=1e-6) for r in out.values())


def test_monotonic_bins(spark):
    y = [0, 0, 0, 0, 1, 0, 0, 1, 1, 1, 0, 1]
    df = spark.createDataFrame([(float(i + 1), v) for i, v in enumerate(y)], "x double, y int")
    out = _bins(W.numeric_bins(df, "y", ["x"], max_bins=4))
    assert [(r["MIN_VALUE"], r["MAX_VALUE"]) for r in out] == [(1, 4), (5, 8), (9, 12)]
    assert [r["WOE"] for r in out] == pytest.approx([0.0, 0.336472, 1.435085], abs=1e-6)
    assert out[0]["IV"] == pytest.approx(0.694493, abs=1e-6)


def test_smote_counts_and_segments(spark):
    from retention.operators.smote import smote
    import random
    rnd = random.Random(7)
    rows = [(i, 0, [rnd.random(), rnd.random()]) for i in range(970)]
    minority = [(1000 + i, 1, [2 + rnd.random(), 2 + rnd.random()]) for i in range(30)]
    # Two identical minority points: distance ties are broken by key.
    minority[1] = (1001, 1, list(minority[0][2]))
    df = spark.createDataFrame(rows + minority, "user_id long, is_churned int, features array<double>")
    out = smote(df, block_rows=8).collect()
    synth = [r for r in out if r["is_synthetic"]]
    assert len(synth) == 261 and all(r["user_id"] is None and r["is_churned"] == 1 for r in synth)
    orig = sorted((r["user_id"], tuple(r["features"])) for r in out if not r["is_synthetic"])
    assert orig == sorted((k, tuple(f)) for k, _, f in rows + minority)
    pts = {k: f for k, _, f in minority}

    def nearest(k):
        d = sorted((sum((a - b) ** 2 for a, b in zip(pts[k], pts[j])), j) for j in pts if j != k)
        return [j for _, j in d[:5]]

    near = {k: nearest(k) for k in pts}
    for r in synth:
        z = r["features"]
        ok = False
        for k, x in pts.items():
            for j in near[k]:
                yv = pts[j]
                seg = [b - a for a, b in zip(x, yv)]
                denom = sum(s * s for s in seg)
                u = 0.0 if denom == 0 else sum((zz - a) * s for zz, a, s in zip(z, x, seg)) / denom
                if -1e-9 <= u <= 1 + 1e-9 and all(math.isclose(a + u * s, zz, abs_tol=1e-9) for a, s, zz in zip(x, seg, z)):
                    ok = True
                    break
            if ok:
                break
        assert ok, z
    again = smote(df.repartition(5), block_rows=8).filter("is_synthetic")
    assert sorted(tuple(r["features"]) for r in again.collect()) == sorted(tuple(r["features"]) for r in synth)


def test_smote_nothing_to_add(spark):
    from retention.operators.smote import smote
    df = spark.createDataFrame([(1, 0, [0.0]), (2, 1, [1.0])], "user_id long, is_churned int, features array<double>")
    assert smote(df, ratio=0.3).filter(F.col("is_synthetic")).count() == 0


def test_text_takes_the_weight_of_its_category(spark):
    bins = spark.createDataFrame(
        [("g", "M", None, None, 0.5), ("g", "F", None, None, -0.5), ("g", None, None, None, 2.0),
         ("n", None, 0.0, 1.0, 0.1), ("n", None, 2.0, 3.0, 0.2)],
        "VAR_NAME string, CATEGORY string, MIN_VALUE double, MAX_VALUE double, WOE double")
    df = spark.createDataFrame([(1, "M", 1.0), (2, "F", 1.5), (3, "X", 9.0), (4, None, None)],
                               "user_id long, g string, n double")
    got = {r[0]: tuple(r)[1:] for r in W.woe_encode(df, bins, ["g", "n"]).collect()}
    assert got == {1: (0.5, 0.1), 2: (-0.5, 0.2), 3: (0.0, 0.0), 4: (2.0, 0.0)}
