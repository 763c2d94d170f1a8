"""Churn feature engineering and modelling on Spark DataFrames and ``pyspark.ml``.

Layout:

* ``sources``   readers and writers: Parquet tables, ';' CSV, source folders, staged tables
* ``functions`` column expressions: dates, numbers, seeded hashes, guarded statistics
* ``operators`` DataFrame -> DataFrame building blocks and fitted estimators
* ``plans``     the jobs a data team runs, each a function of (spark, table_root)
* ``streaming`` the continuously maintained daily match table
"""

__version__ = "0.1.0"
