"""Risk bands of numeric fields, found from the loan book itself."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.quantiles import melt
from loanlens.functions.ranking import running_totals

# Edges are looked for at every twentieth of the loans.
PARTS = 20
MOST_BANDS = 5


def candidate_edges(df: DataFrame, cols: Sequence[str], label_col: str = "defaulted", parts: int = PARTS) -> DataFrame:
    """``(feature, edge, loans, defaults)``: loans and defaults at or below each candidate edge, and below the maximum,
    which comes last. An edge is the smallest value with at least k / ``parts`` of the loans at or below it."""
    values = melt(df, cols, [label_col], "feature", "edge")
    counts = values.groupBy("feature", "edge").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label_col).cast("long")).alias("bad"))
    sizes = counts.groupBy("feature").agg(F.sum("n").alias("size"), F.max("edge").alias("most"))
    totals = running_totals(counts, ["feature"], "edge", ["n", "bad"], descending=False).join(sizes, "feature")
    reached = lambda loans: F.floor(loans * parts / F.col("size"))
    is_edge = reached(F.col("cum_n")) > reached(F.col("cum_n") - F.col("n"))
    return totals.where(is_edge | (F.col("edge") == F.col("most"))).select(
        "feature", "edge", F.col("cum_n").alias("loans"), F.col("cum_bad").alias("defaults")
    )


def _bands(points: Sequence[tuple[float, int, int]]) -> list[tuple]:
    """The bands of the edges with the highest information value; ``points`` are loans and defaults up to each edge."""
    *inner, last = points
    bad, good = last[2], last[1] - last[2]
    best, best_value = (last,), 0.0
    for count in range(1, MOST_BANDS):
        for edges in combinations(inner, count):
            cuts = (*edges, last)
            value = _information(cuts, good, bad)
            if value is not None and (len(best) == 1 or value > best_value):
                best, best_value = cuts, value
    out, before = [], (None, 0, 0)
    for order, cut in enumerate(best, 1):
        loans, defaults = cut[1] - before[1], cut[2] - before[2]
        out.append((order, before[0], None if cut is last else cut[0], loans, defaults, defaults / loans, best_value))
        before = cut
    return out


def _information(cuts: Sequence[tuple[float, int, int]], good: int, bad: int) -> float | None:
    """Information value of the bands, or none if one lacks a class or their default rates turn."""
    value, loans, defaults, rates = 0.0, 0, 0, []
    for _, up_to, bad_up_to in cuts:
        n, d = up_to - loans, bad_up_to - defaults
        if not 0 < d < n:
            return None
        # Compared as whole numbers, so that equal rates are never taken for different ones.
        if rates:
            turn = d * rates[-1][1] - rates[-1][0] * n
            if turn == 0 or (len(rates) > 1 and (turn > 0) != rising):
                return None
            rising = turn > 0
        rates.append((d, n))
        g, b = (n - d) / good, d / bad
        value += (g - b) * math.log(g / b)
        loans, defaults = up_to, bad_up_to
    return value


BAND_COLUMNS = ["band_order", "lower", "upper", "applicants", "defaults", "default_rate", "information_value"]


def optimal_risk_bands(df: DataFrame, cols: Sequence[str], label_col: str = "defaulted") -> DataFrame:
    """Bands of each numeric column whose default rates only rise or only fall, with the highest information value.

    Only the loans and defaults up to at most 20 edges per column reach the search, whatever the size of the book.
    A column without such a choice of edges has one band, of value 0.
    """

    def search(group: pd.DataFrame) -> pd.DataFrame:
        points = group.sort_values("edge")[["edge", "loans", "defaults"]].itertuples(index=False, name=None)
        bands = pd.DataFrame(_bands([(e, int(n), int(d)) for e, n, d in points]), columns=BAND_COLUMNS)
        bands.insert(0, "feature", group["feature"].iloc[0])
        return bands

    kinds = "feature string, band_order int, lower double, upper double, applicants long, defaults long, default_rate double, information_value double"
    return candidate_edges(df, cols, label_col).groupBy("feature").applyInPandas(search, kinds)
