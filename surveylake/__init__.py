"""surveylake: load, model, check and analyse workplace mental-health survey data on Spark.

The package is organised by role:

- ``sources``    read landing objects (CSV files, zip archives), the lake snapshot and tables.
- ``functions``  column expressions shared by many jobs (timestamp rules, answer tests).
- ``operators``  DataFrame -> DataFrame building blocks: models, checks, profiles, indicators.
- ``plans``      multi-step flows that write: snapshot, raw table, models, full refresh.
- ``streaming``  Structured Streaming jobs over the arriving feed files.
- ``jobs``       ready-made jobs ``job(spark, data_dir) -> DataFrame`` over a folder of tables.
"""

import sys

from pyspark import cloudpickle

from surveylake.schema import FACT_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, STRING_COLUMNS

# The few Python functions that run on executors (archive unpacking, Unicode folding) are
# shipped with the job by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["FACT_COLUMNS", "RAW_COLUMNS", "RAW_SCHEMA", "STRING_COLUMNS"]
