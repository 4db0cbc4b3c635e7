"""Numeric features that say what others say already."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A feature whose variance the others inflate this many times is redundant.
MOST_INFLATION = 5.0


def feature_redundancy(df: DataFrame, cols: Sequence[str], most_inflation: float = MOST_INFLATION) -> DataFrame:
    """``(feature, r_squared, variance_inflation, closest_feature, closest_correlation, redundant)`` per column.

    ``r_squared`` is how much of the column a linear model of all others explains, and the inflation is
    1 / (1 - r_squared), infinite for a column that the others determine. Both come from one distributed correlation
    matrix over the rows without a missing value. All is null for a column that does not vary, or without two such rows.
    """
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    vectors = VectorAssembler(inputCols=list(cols), outputCol="_values", handleInvalid="skip").transform(rows).select("_values")
    varying, matrix = [], None
    if len(vectors.take(2)) == 2:
        matrix = Correlation.corr(vectors, "_values").first()[0].toArray()
        low, high = vectors.select(Summarizer.metrics("min", "max").summary(vectors["_values"]).alias("s")).select("s.min", "s.max").first()
        # Rounding can make a column that does not vary seem to correlate with others.
        varying = [i for i in range(len(cols)) if low[i] < high[i]]
    out = []
    for i, name in enumerate(cols):
        others = [j for j in varying if j != i]
        if i not in varying or not others:
            out.append((name, None, None, None, None, None))
            continue
        with_others = matrix[i, others]
        explained = float(with_others @ np.linalg.lstsq(matrix[np.ix_(others, others)], with_others, rcond=1e-10)[0])
        explained = min(max(explained, 0.0), 1.0)
        inflation = 1 / (1 - explained) if explained < 1 - 1e-10 else float("inf")
        closest = max(others, key=lambda j: (abs(matrix[i, j]), -j))
        out.append((name, explained, inflation, cols[closest], float(matrix[i, closest]), inflation > most_inflation))
    kinds = "feature string, r_squared double, variance_inflation double, closest_feature string, closest_correlation double, redundant boolean"
    return df.sparkSession.createDataFrame(out, kinds)
