"""Texts packed for a shuffle come back as they were, and only equal rows look equal."""

from __future__ import annotations

from pyspark.sql import functions as F

from surveylake.functions.packing import PACKED, pack_texts, unpack_texts


def test_packed_texts_come_back(spark):
    # Made-up values, some with the control characters that the packed form uses itself.
    rows = [("a", "b"), ("", ""), (None, None), ("", None), ("a\x1fb", ""), ("\x1e", None), (None, "\x1e"), ("ab", ""), ("é\n", " ")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "n int, x string, y string")
    packed = pack_texts(df, ["x", "y"])
    assert [tuple(r)[1:] for r in unpack_texts(packed, ["x", "y"]).orderBy("n").collect()] == rows
    assert packed.select(*PACKED).distinct().count() == len(rows)


def test_bytes_that_are_no_text_are_kept(spark):
    df = spark.range(2).select(F.when(F.col("id") == 0, F.unhex(F.lit("ff41"))).otherwise(F.unhex(F.lit("fe41"))).cast("string").alias("x"),
                               F.lit("b").alias("y"))
    back = unpack_texts(pack_texts(df, ["x", "y"]), ["x", "y"]).select(F.hex(F.col("x").cast("binary"))).collect()
    assert {r[0] for r in back} == {"FF41", "FE41"}
