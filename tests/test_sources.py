"""Reading CSV files and source folders; the lines are made up for the tests."""

import gzip
import os

import pytest
from pyspark.sql import types as T

from retention.plans import features
from retention.sources.discovery import discover

SCHEMA = T.StructType([T.StructField("log_dt", T.DateType()), T.StructField("user_id", T.LongType()),
                       T.StructField("spent", T.DoubleType())])
LINES = ["log_dt;user_id;spent", "2019-09-01;1; 2.5 ", "2019-09-01;1", "2019-09-01;1;2;3", "", "2019-09-02;2;\\N",
         "2019-09-02;2;1e3", "01.09.2019;3;1", "2019-09-03;4;1,5", "None;NA;"]


def test_two_files_of_one_source_are_refused(spark, scratch):
    for name in ("sample.csv", "sample.csv.gz"):
        open(os.path.join(scratch, name), "w").close()
    with pytest.raises(ValueError):
        discover(spark, scratch)
