"""Exact ranks and running sums without a single-task window.

A window ordered over a whole model or label class sends all of its rows to one
task. These helpers cut the ordered key range into buckets, compute per-bucket
totals (a small table), turn them into bucket offsets, and finish with a window
inside each bucket. The result is exact and each task holds one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Target rows per window task, and bounds on the number of buckets.
ROWS_PER_BUCKET = 250_000
MIN_BUCKETS = 8
MAX_BUCKETS = 4096
# Edges between two that are looked at first.
EDGE_STEP = 64


def bucket_count(df: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET, max_buckets: int = MAX_BUCKETS) -> int:
    """Buckets so that each window task holds about ``rows_per_bucket`` rows.
    Costs one count of ``df``, which callers pass already reduced (distinct
    scores, clean records), so it is a cheap aggregate."""
    n = df.count()
    return int(min(max_buckets, max(MIN_BUCKETS, math.ceil(n / rows_per_bucket))))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = True,
    n_buckets: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same group at or before this row.

    ``df`` must hold one row per (group, order value), e.g. counts per distinct
    score. Rows are ordered by ``order_col`` (descending by default). Bucket edges
    are approximate percentiles of the order values per group, so buckets stay
    balanced whatever the value distribution; equal values share a bucket.
    """
    group_cols = list(group_cols)
    if n_buckets is None:
        n_buckets = bucket_count(df)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = df.groupBy(*group_cols).agg(F.percentile_approx(order_col, probs, 10000).alias("_edges"))
    # Two short looks instead of one at every edge: first at each EDGE_STEP-th, then between two of them.
    coarse = F.filter(F.col("_edges"), lambda e, i: F.pmod(i + 1, F.lit(EDGE_STEP)) == 0)
    edges = edges.withColumn("_coarse", coarse)
    steps = F.size(F.filter(F.col("_coarse"), lambda e: e < F.col(order_col)))
    near = F.slice("_edges", steps * EDGE_STEP + 1, F.lit(EDGE_STEP))
    below = steps * EDGE_STEP + F.size(F.filter(near, lambda e: e < F.col(order_col)))
    bucket = (F.lit(n_buckets - 1) - below) if descending else below
    keyed = df.join(edges, group_cols).withColumn("_bucket", bucket).drop("_edges", "_coarse")
    totals = keyed.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
    )
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = keyed.join(offsets, group_cols + ["_bucket"])
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_o_{c}") + F.sum(c).over(within))
    return out.drop("_bucket", *[f"_o_{c}" for c in sum_cols])


def uniform_key(seed: int, *cols: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a seed and key columns.

    Depends only on the values, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52)))


def exact_rank_by_uniform(
    df: DataFrame,
    group_cols: Sequence[str],
    u_col: str,
    tie_col: str,
    n_buckets: int | None = None,
    rank_col: str = "rank",
    size_col: str = "group_size",
) -> DataFrame:
    """Rank rows 1..n within each group by (u_col, tie_col) with balanced tasks.

    ``u_col`` must lie in [0, 1) and be spread evenly (see ``uniform_key``), so
    fixed-width buckets of it hold similar row counts. Adds the group size too.
    """
    group_cols = list(group_cols)
    if n_buckets is None:
        n_buckets = bucket_count(df, rows_per_bucket=1_000_000, max_buckets=1 << 20)
    keyed = df.withColumn("_bucket", F.least(F.floor(F.col(u_col) * n_buckets), F.lit(n_buckets - 1)))
    counts = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = counts.select(
        *group_cols,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(whole).alias(size_col),
    )
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(u_col), F.col(tie_col))
    return (
        keyed.join(offsets, group_cols + ["_bucket"])
        .withColumn(rank_col, (F.col("_off") + F.row_number().over(within)).cast("long"))
        .drop("_bucket", "_off")
    )
