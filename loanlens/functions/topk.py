"""Smallest-k rows per group with bounded work per task.

A plain ``row_number`` window puts a whole group in one task, which fails when
one key holds a large share of the rows. Here rows are first ranked within
(group, salt) sub-groups, only the k best of each survive, and a second window
ranks those few survivors per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def smallest_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_of: Column,
    salts: int = 64,
    rank_col: str = "k",
) -> DataFrame:
    """The k first rows of each group by ``order`` (which must be a total order
    within the group), with their 1-based rank. ``salt_of`` spreads a group's rows
    (e.g. a hash of the row id)."""
    group_cols = list(group_cols)
    salted = df.withColumn("_salt", F.pmod(salt_of, F.lit(salts)))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)
