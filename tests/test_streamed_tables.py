"""Tables maintained by a stream: merged batches, stops in the middle of them, and the list of absences."""

import datetime as dt
import os
import random

import pytest

from retention.streaming import newest_rows
from retention.streaming.absences import read_absences, start_login_days

KEYS = ["user_id"]


def _day(text):
    return dt.date.fromisoformat(text)


def _expected(logins, last_day, away=30):
    out = set()
    for user in {u for u, _ in logins}:
        days = sorted({d for u, d in logins if u == user and d <= last_day})
        for day, following in zip(days, [*days[1:], None]):
            gap = (following - day).days if following else None
            if (gap is None or gap > away) and day + dt.timedelta(away) <= last_day:
                out.add((user, day, following, gap))
    return out


def test_absences_whatever_the_arrival_order(spark, scratch, monkeypatch):
    # Made-up logins: borders of 30 and 31 days, days after the end, and random ones; every third row arrives twice.
    rng = random.Random(5)
    logins = [(1, _day("2019-07-05")), (1, _day("2019-08-04")), (2, _day("2019-07-05")), (2, _day("2019-08-05")),
              (3, _day("2019-10-31")), (4, _day("2019-11-01")), (5, _day("2019-10-20")), (5, _day("2019-12-01"))]
    logins += [(u, _day("2019-06-01") + dt.timedelta(rng.randrange(183))) for u in range(6, 30) for _ in range(rng.randrange(1, 9))]
    arriving = logins + logins[::3]
    rng.shuffle(arriving)
    feed, table, progress = (os.path.join(scratch, p) for p in ("feed", "table", "progress"))

    def run():
        stream = spark.readStream.schema("user_id long, log_dt date").parquet(os.path.join(feed, "*"))
        start_login_days(stream, "2019-11-30", table, progress, merge_every=2).awaitTermination()

    merge = newest_rows.merge_batches
    for part in range(5):
        rows = spark.createDataFrame(arriving[part::5], "user_id long, log_dt date")
        rows.coalesce(1).write.parquet(os.path.join(feed, f"part{part}"))
        if part == 2:
            def stopped(session, path, schema, keys, before):
                # A merge that stops after some of its files, before it is marked as complete.
                newest_rows.newest_rows(session, path, schema, keys, before).limit(1).write.parquet(f"{path}/merged={before}")
                os.remove(f"{path}/merged={before}/_SUCCESS")
                raise RuntimeError("stopped")

            monkeypatch.setattr(newest_rows, "merge_batches", stopped)
            with pytest.raises(Exception, match="stopped"):
                run()
            monkeypatch.setattr(newest_rows, "merge_batches", merge)
        run()
        seen = [row for i in range(part + 1) for row in arriving[i::5]]
        got = {tuple(r) for r in read_absences(spark, table, "2019-11-30").collect()}
        assert got == _expected(seen, _day("2019-11-30"))
    assert [f.rsplit("/", 1)[1] for f in newest_rows.folders(spark, table)] == ["merged=4", "batch=4"]
    assert (2, _day("2019-07-05"), _day("2019-08-05"), 31) in got
    assert [r[1] for r in got if r[0] in (1, 4)] == [_day("2019-08-04")]


def test_table_without_batches_is_empty(spark, scratch):
    assert read_absences(spark, os.path.join(scratch, "none"), "2019-11-30").count() == 0


def test_state_lies_on_disk_and_the_session_keeps_its_settings(spark, scratch):
    feed, table, progress = (os.path.join(scratch, p) for p in ("feed", "table", "progress"))
    spark.createDataFrame([(1, _day("2019-07-05"))], "user_id long, log_dt date").write.parquet(os.path.join(feed, "0"))
    before = {key: spark.conf.get(key, None) for key in newest_rows.STATE_CONF}
    stream = spark.readStream.schema("user_id long, log_dt date").parquet(os.path.join(feed, "*"))
    start_login_days(stream, "2019-11-30", table, progress).awaitTermination()
    assert {key: spark.conf.get(key, None) for key in newest_rows.STATE_CONF} == before
    saved = os.listdir(os.path.join(progress, "state", "0", "0"))
    assert any(name.endswith((".changelog", ".zip")) for name in saved) and not any(name.endswith(".delta") for name in saved)
