"""Operators for preparing text corpora for language-model training.

One module per operator; every module offers the operator itself (DataFrame in, DataFrame out)
and a ready-made job ``job(spark, data_dir) -> DataFrame`` over the stored tables.
"""
