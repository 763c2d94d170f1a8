"""Typed catalog tables: what is refused, and what readers see."""

import os
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from retention.plans.warehouse import log_quality_report, typed_warehouse_load
from retention.sources.tables import read_table
from retention.sources.typed_tables import declare_table, load_table


@pytest.fixture()
def table(spark, scratch):
    name = f"players_{uuid4().hex}"
    rows = spark.createDataFrame([(1, " A ", 1.5), (1, "", None)], "id int, name string, spent double")
    declare_table(spark, name, rows.schema, scratch)
    assert spark.table(name).count() == 0
    load_table(name, rows, scratch)
    return name, scratch, sorted(map(str, rows.collect()))


def contents(spark, name):
    return sorted(map(str, spark.table(name).collect()))


@pytest.mark.parametrize(("row", "schema", "message"), [
    ((1, "a"), "id int, name string", "lacks column spent"),
    ((1, "a", 1.0, 2), "id int, name string, spent double, more int", "unknown column more"),
    (("ten", "a", 1.0), "id string, name string, spent double", "column id of .* 1 values do not fit"),
    ((3.5, "a", 1.0), "id double, name string, spent double", "column id of"),
    ((2 ** 40, "a", 1.0), "id long, name string, spent double", "column id of"),
    (([1], "a", 1.0), "id array<int>, name string, spent double", "column id of .* is int, not array<int>")])
def test_loads_that_do_not_fit_are_refused(spark, table, row, schema, message):
    name, folder, before = table
    with pytest.raises(ValueError, match=message):
        load_table(name, spark.createDataFrame([row], schema), folder)
    assert contents(spark, name) == before


def test_contents_change_only_when_complete(spark, table, monkeypatch):
    name, folder, before = table
    new = spark.createDataFrame([(2.0, "b", "7"), (None, "c", "2.5")], "spent double, name string, id string")
    new = new.where("id = '7'")
    write = DataFrameWriter.parquet

    def stop_after_writing(self, path):
        write(self, path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_after_writing)
    with pytest.raises(RuntimeError):
        load_table(name, new, folder)
    monkeypatch.undo()
    assert contents(spark, name) == before
    for _ in range(2):
        load_table(name, new, folder)
        assert [tuple(r) for r in spark.table(name).collect()] == [(7, "b", 2.0)]


def test_all_tables_are_loaded(spark, sf0001):
    for _ in range(2):
        found = typed_warehouse_load(spark, sf0001).collect()
    assert len({r["table_name"] for r in found}) == 7
    for r in found:
        source = read_table(spark, sf0001, r["table_name"])
        assert source.dtypes[r["position"] - 1] == (r["column_name"], r["data_type"])
    logins = read_table(spark, sf0001, "daily_logins")
    row = next(r for r in found if r["column_name"] == "session_amt")
    assert (row["row_count"], row["null_count"]) == (logins.count(), logins.where("session_amt is null").count())


def test_quality_report_of_empty_tables(spark, sf0001, scratch):
    for name in ("daily_logins", "daily_reports", "daily_abusers", "daily_shop", "payment_days"):
        read_table(spark, sf0001, name).limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert all(set(tuple(r)[1:]) == {0} for r in log_quality_report(spark, scratch).collect())
