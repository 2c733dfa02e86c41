"""Ready-made jobs over a folder of stored tables.

Each job is ``job(spark, data_dir) -> DataFrame``: it reads the tables it needs from
``data_dir`` (``<name>.parquet`` per table), runs the operators and returns the result lazily.
Jobs that write (snapshots, tables, stream checkpoints) put their files in a fresh folder
below the session's shared checkpoint folder and return a DataFrame over what they wrote.
"""
