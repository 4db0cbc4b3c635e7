"""Column profiles that grow with the data: each load is summed up once, and later jobs merge the summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import is_missing, safe_ratio
from loanlens.functions.quantiles import melt

QUANTILES = {"p05": 0.05, "p25": 0.25, "median": 0.5, "p75": 0.75, "p95": 0.95}
KEYS = ["day", "column_name"]


def daily_sketches(df: DataFrame, day: Column, cols: Sequence[str]) -> DataFrame:
    """One row per day and numeric column: exact counts, sums and extremes, and sketches of distinct values and quantiles."""
    values = melt(df.withColumn("day", day), cols, ["day"])
    value = F.when(~is_missing("value", True), F.col("value"))
    return values.withColumn("value", value).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.sum("value").alias("total"),
        F.sum(F.col("value") * F.col("value")).alias("squares"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        F.hll_sketch_agg(F.xxhash64("value")).alias("distinct_sketch"),
        F.kll_sketch_agg_double("value").alias("quantile_sketch"),
    )


def merged_profile(sketches: DataFrame, by: Sequence[str] = ("column_name",)) -> DataFrame:
    """The profile of each column over all rows that went into the sketches."""
    merged = sketches.groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_values", "total", "squares")],
        F.min("least").alias("least"),
        F.max("most").alias("most"),
        F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
        F.kll_merge_agg_double("quantile_sketch").alias("quantile_sketch"),
    )
    n = F.col("n_values")
    spread = F.greatest(F.col("squares") - safe_ratio(F.col("total") * F.col("total"), n), F.lit(0.0))
    # Every missing value has the same hash, which counts as one distinct value.
    distinct = F.greatest(F.hll_sketch_estimate("distinct_sketch") - F.when(n < F.col("n_rows"), 1).otherwise(0), F.lit(0))
    quantile = lambda p: F.when(n > 0, F.kll_sketch_get_quantile_double("quantile_sketch", F.lit(p)))
    return merged.select(
        *by,
        "n_rows",
        (F.col("n_rows") - n).alias("n_missing"),
        F.when(n > 0, distinct).otherwise(0).cast("long").alias("approx_distinct"),
        safe_ratio(F.col("total"), n).alias("mean"),
        F.sqrt(safe_ratio(spread, n - 1)).alias("std"),
        F.col("least").alias("min"),
        *[quantile(p).alias(name) for name, p in QUANTILES.items()],
        F.col("most").alias("max"),
    )


class ProfileStore:
    """Daily sketches in Parquet folders under ``root``, one folder for each load.

    A load is named by its caller. Adding it again replaces it, so a job that failed can be repeated. Rows of one
    load are read once, when they are added; rows that arrive late for a day go into a load of their own.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def add(self, load: str, df: DataFrame, day: Column, cols: Sequence[str]) -> None:
        daily_sketches(df, day, cols).write.mode("overwrite").parquet(f"{self.root}/load={load}")

    def sketches(self) -> DataFrame:
        return self.spark.read.parquet(self.root)

    def profile(self) -> DataFrame:
        return merged_profile(self.sketches())
