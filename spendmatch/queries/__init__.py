"""Named queries that run each job and report against a data folder.

Each function takes ``(spark, data_dir)``, where the folder contains one ``<table>.parquet`` per table, and
returns a DataFrame. The data folder is never modified: jobs that write or export data use a scratch
folder under ``spark.checkpoint.dir``. To keep a job's output, call it from ``spendmatch.plans``
or ``spendmatch.streaming`` with your own paths.

The ``*_sql`` modules define equivalent DuckDB SQL queries, which the tests use as an independent reference.
"""
