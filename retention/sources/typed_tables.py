"""Catalog tables with declared column types, replaced as a whole.

A load is checked against the declaration, written beside the present contents and made visible by one change of the
table's location, so that readers find either the earlier rows or all of the new ones. Earlier versions stay on disk.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def declare_table(spark: SparkSession, name: str, schema: StructType, folder: str) -> None:
    """Create the table ``name`` with these columns and no rows under ``folder``, unless it exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{folder}/{uuid4().hex}'")


def load_table(name: str, rows: DataFrame, folder: str) -> None:
    """Replace the contents of the declared table ``name`` by ``rows``, in a new folder under ``folder``.

    A missing or additional column, or a value that its declared type cannot hold unchanged, raises an error that names
    table and column, and the table keeps its rows. Columns are matched by name, whatever their order.
    """
    spark = rows.sparkSession
    declared = spark.table(name).schema
    for kind, gone in (("lacks", set(declared.names) - set(rows.columns)), ("has an unknown", set(rows.columns) - set(declared.names))):
        if gone:
            raise ValueError(f"the load of {name} {kind} column {', '.join(sorted(gone))}")
    if len(rows.columns) != len(declared):
        raise ValueError(f"the load of {name} repeats a column")
    other = [f for f in declared if f.dataType != rows.schema[f.name].dataType]
    typed = {}
    for field in other:
        given = rows.schema[field.name].dataType
        try:
            typed[field.name] = F.col(f"`{field.name}`").try_cast(field.dataType)
            rows.select(typed[field.name].try_cast(given))
        except AnalysisException as error:
            raise ValueError(f"column {field.name} of {name} is {field.dataType.simpleString()}, not {given.simpleString()}") from error
    if other:
        misfits = rows.agg(*[F.count_if(~F.col(f"`{c}`").eqNullSafe(value.try_cast(rows.schema[c].dataType))).alias(c)
                             for c, value in typed.items()]).first()
        for field in other:
            if misfits[field.name]:
                raise ValueError(f"column {field.name} of {name} is {field.dataType.simpleString()}: "
                                 f"{misfits[field.name]} values do not fit")
    version = f"{folder}/{uuid4().hex}"
    rows.select(*[typed.get(c, F.col(f"`{c}`")).alias(c) for c in declared.names]).write.parquet(version)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    spark.catalog.refreshTable(name)


def describe_table(spark: SparkSession, name: str) -> list[tuple]:
    """``(table, position, column, type, rows, nulls)`` of every column, as read from the table."""
    table = spark.table(name)
    found = table.agg(F.count("*"), *[F.count_if(F.col(f"`{c}`").isNull()) for c in table.columns]).first()
    return [(name.rpartition(".")[2], i + 1, f.name, f.dataType.simpleString(), found[0], found[i + 1])
            for i, f in enumerate(table.schema)]
