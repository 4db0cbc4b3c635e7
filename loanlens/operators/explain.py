"""Explanations: coefficient and tree-importance rankings, additive attributions
(linear and path-dependent tree Shapley values), global importance and per-
applicant reason codes.

Attribution tables are long: (model, record, feature, shap). Tree attributions
run in ``mapInPandas`` over Arrow batches with the compiled trees shipped in the
task closure (model sized); everything else is column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import spec
from loanlens.functions.treeshap import compile_leaves, tree_interactions, tree_shap
from loanlens.operators.training import TreeNodes


def _ranked(df: DataFrame, order: list, k: int, partition: list[str] | None = None) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def coefficient_table(spark: SparkSession, names: list[str], coefficients: list[float], intercept: float | None = None) -> DataFrame:
    rows = [(n, float(c)) for n, c in zip(names, coefficients)]
    if intercept is not None:
        rows.append(("(intercept)", float(intercept)))
    df = spark.createDataFrame(rows, "feature string, coefficient double")
    return df.select("feature", "coefficient", F.abs("coefficient").alias("abs_coefficient"), F.exp("coefficient").alias("odds_ratio"))


def coefficient_ranking(coefs: DataFrame, k: int = 10) -> DataFrame:
    ranked = _ranked(coefs.filter(F.col("feature") != "(intercept)"), [F.col("abs_coefficient").desc(), F.col("feature")], k)
    return ranked.select("rank", "feature", "coefficient", "abs_coefficient", "odds_ratio")


def total_gain(trees: list[TreeNodes], n_features: int) -> list[float]:
    """Per feature, the sum over splits of gain x cover, normalised to sum to 1."""
    g = [0.0] * n_features
    for t in trees:
        for i, f in enumerate(t.feature):
            if f >= 0:
                g[f] += t.gain[i] * t.cover[i]
    s = sum(g)
    return [x / s if s > 0 else 0.0 for x in g]


def importance_ranking(spark: SparkSession, names: list[str], forest: list[float], boosted: list[float], k: int = 15) -> DataFrame:
    def norm(v):
        s = sum(v)
        return [x / s if s > 0 else 0.0 for x in v]

    rows = list(zip(names, norm(forest), norm(boosted)))
    df = spark.createDataFrame(rows, "feature string, forest_importance double, boosted_importance double")
    return _ranked(df, [F.col("forest_importance").desc(), F.col("feature")], k).select(
        "rank", "feature", "forest_importance", "boosted_importance"
    )


def feature_means(train_design: DataFrame, width: int) -> list[float]:
    row = train_design.agg(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(width)]).first()
    return [float(row[f"m{i}"]) for i in range(width)]


def _linear_attributions(names: list[str], coefficients: list[float], means: list[float]) -> Column:
    """Array of (feature, value, shap) in the order of the features: coefficient x (value - train mean)."""
    return F.array(
        *[
            F.struct(
                F.lit(n).alias("feature"),
                F.col("features")[i].alias("value"),
                (F.lit(float(c)) * (F.col("features")[i] - F.lit(float(m)))).alias("shap"),
            )
            for i, (n, c, m) in enumerate(zip(names, coefficients, means))
        ]
    )


def linear_shap(test_design: DataFrame, names: list[str], coefficients: list[float], intercept: float, means: list[float]) -> DataFrame:
    """The attributions of each record, one row per feature, with the base value
    intercept + sum(coefficient x mean); base + sum = log-odds."""
    base = float(intercept) + math.fsum(c * m for c, m in zip(coefficients, means))
    return test_design.select(spec.CODED_ID, F.inline(_linear_attributions(names, coefficients, means))).withColumn("base_value", F.lit(base))


def reason_codes(test_design: DataFrame, names: list[str], coefficients: list[float], means: list[float], k: int = 3) -> DataFrame:
    """Per record: up to k risk-raising (largest positive) and k risk-lowering (most negative) features of the
    linear model; ties go by feature name, and zero attributions are never listed. Sorted within each row, so
    nothing is shuffled."""
    shap = F.col("_shap")

    def first(direction: str, sign: int) -> Column:
        sized = F.transform(F.filter(shap, lambda a: a["shap"] * sign > 0), lambda a: F.struct((-sign * a["shap"]).alias("order"), a["feature"].alias("feature"), a["shap"].alias("shap")))
        listed = F.slice(F.sort_array(sized), 1, k)
        return F.transform(listed, lambda a, i: F.struct(F.lit(direction).alias("direction"), (i + 1).cast("int").alias("rank"), a["feature"].alias("feature"), a["shap"].alias("shap")))

    rows = test_design.select(spec.CODED_ID, _linear_attributions(names, coefficients, means).alias("_shap"))
    return rows.select(spec.CODED_ID, F.inline(F.concat(first("raises", 1), first("lowers", -1))))


SHAP_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField(spec.CODED_ID, T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("shap", T.DoubleType()),
        T.StructField("base_value", T.DoubleType()),
    ]
)


def tree_shap_table(test_design: DataFrame, model_name: str, trees: list[TreeNodes], names: list[str], scale: float = 1.0, chunk: int = 64) -> DataFrame:
    """Path-dependent tree Shapley values per record and feature. ``scale``
    multiplies every leaf (1 / trees for a forest's averaged probability)."""
    groups, base = compile_leaves(trees, scale)
    width = len(names)
    feature_names = np.array(names, dtype=object)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x_all = np.vstack(batch["features"].to_numpy()).astype(float)
            ids_all = batch[spec.CODED_ID].to_numpy()
            for start in range(0, len(batch), chunk):
                x = x_all[start : start + chunk]
                ids = ids_all[start : start + chunk]
                phi = tree_shap(x, groups, width)
                yield pd.DataFrame(
                    {
                        "model_name": model_name,
                        spec.CODED_ID: np.repeat(ids, width),
                        "feature": np.tile(feature_names, len(ids)),
                        "shap": phi.reshape(-1),
                        "base_value": base,
                    }
                )

    return _over_all_cores(test_design.select(spec.CODED_ID, "features")).mapInPandas(explain, SHAP_SCHEMA)


def _over_all_cores(rows: DataFrame) -> DataFrame:
    """Attribution is CPU-bound per row: rows that arrive in fewer parts (a small test split is often one) are spread."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism) if rows.rdd.getNumPartitions() < parallelism else rows


def interaction_effects(design: DataFrame, trees: list[TreeNodes], names: list[str], k: int = 20, chunk: int = 64) -> DataFrame:
    """The k pairs of features that do most together beyond what each does alone: mean absolute Shapley interaction
    value over the rows, and the mean with its sign. Pairs that never share a path have none and are left out."""
    groups, _ = compile_leaves(trees)
    width = len(names)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, absolute = np.zeros((width, width)), np.zeros((width, width))
        for batch in batches:
            x = np.vstack(batch["features"].to_numpy()).astype(float) if len(batch) else np.zeros((0, width))
            for start in range(0, len(x), chunk):
                values = tree_interactions(x[start : start + chunk], groups, width)
                total += values.sum(axis=0)
                absolute += np.abs(values).sum(axis=0)
        first, second = np.nonzero(absolute)
        yield pd.DataFrame({"first": first, "second": second, "total": total[first, second], "absolute": absolute[first, second]})

    parts = _over_all_cores(design.select("features")).mapInPandas(explain, "first int, second int, total double, absolute double")
    count = design.count()
    name = lambda place: F.get(F.array(*[F.lit(n) for n in names]), F.col(place))
    pairs = parts.groupBy("first", "second").agg((F.sum("absolute") / count).alias("mean_abs_interaction"), (F.sum("total") / count).alias("mean_interaction"))
    pairs = pairs.select(name("first").alias("feature"), name("second").alias("other_feature"), "mean_abs_interaction", "mean_interaction")
    return _ranked(pairs, [F.col("mean_abs_interaction").desc(), F.col("feature"), F.col("other_feature")], k).select("rank", *pairs.columns)


def global_importance(attributions: DataFrame, k: int = 15) -> DataFrame:
    g = attributions.groupBy("model_name", "feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    return _ranked(g, [F.col("mean_abs_shap").desc(), F.col("feature")], k, ["model_name"]).select(
        "model_name", "rank", "feature", "mean_abs_shap"
    )
