"""Array expressions against plain loops, also on arrays longer than a block of blocks."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F

from loanlens.llm.arrays import part, running


def test_running_values_and_parts(spark):
    rows = [[], [7], list(range(64)), [(i * 7919) % 101 for i in range(9000)]]
    frame = spark.createDataFrame([(r,) for r in rows], "v array<int>")
    got = frame.select(running(F.col("v"), lambda a, b: a + b).alias("sums"), running(F.col("v"), F.greatest).alias("most"), part(F.col("v"), F.lit(62), F.lit(5)).alias("part")).collect()
    for row, out in zip(rows, got, strict=True):
        assert out.sums == list(accumulate(row)) and out.most == list(accumulate(row, max)) and out.part == row[62:67]
