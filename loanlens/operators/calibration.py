"""Calibrated probabilities of default, and how certain a model's metrics are."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.evaluation import model_leaderboard

METRICS = ["roc_auc", "accuracy", "precision", "recall", "f1", "brier"]
RESAMPLES = 500
SEED = 42
# Ranges of scores in which a resample counts loans; scores within one range count as tied.
SCORE_RANGES = 400


def score_rates(labelled: DataFrame) -> DataFrame:
    """Loans and default rate per model, fold and distinct PD: all that a calibration map is fitted on."""
    return labelled.groupBy("model_name", "fold", "estimated_pd").agg(
        F.count(F.lit(1)).cast("double").alias("loans"), F.avg("defaulted").alias("default_rate")
    )


def fit_calibration(rates: DataFrame) -> IsotonicRegressionModel | None:
    """The non-decreasing map from PD to default rate with the least squared error; none without rows."""
    if rates.isEmpty():
        return None
    return IsotonicRegression(featuresCol="estimated_pd", labelCol="default_rate", weightCol="loans").fit(rates)


def calibrated(labelled: DataFrame, maps: dict[tuple[str, int], IsotonicRegressionModel | None]) -> DataFrame:
    """``calibrated_pd`` beside each PD, by the map of the row's model and fold.

    A map is linear between its points and constant outside them. Without a map the value is null.
    """
    points = {key: (m.boundaries.toArray(), m.predictions.toArray()) for key, m in maps.items() if m}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pds = batch["estimated_pd"].to_numpy()
            keys = list(zip(batch["model_name"].to_pylist(), batch["fold"].to_pylist(), strict=True))
            out = np.full(len(pds), np.nan)
            for key in set(keys) & points.keys():
                rows = np.array([k == key for k in keys])
                out[rows] = np.interp(pds[rows], *points[key])
            yield batch.append_column("calibrated_pd", pa.array(out, from_pandas=True))

    rows = labelled.select("model_name", "record_id", "fold", "estimated_pd", "defaulted")
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(run, f"{schema}, calibrated_pd double")


def brier_change(scored: DataFrame) -> DataFrame:
    """Brier score of each model before and after calibration, over the loans that have both."""
    error = lambda column: F.avg(F.pow(F.col(column) - F.col("defaulted"), 2))
    both = scored.where(F.col("calibrated_pd").isNotNull())
    return both.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("loans"), error("estimated_pd").alias("brier_before"), error("calibrated_pd").alias("brier_after")
    )


def _drawn(labelled: DataFrame, edges: np.ndarray, resamples: int, seed: int) -> DataFrame:
    """``(model_name, score_range, defaults, repaid, squares)``: per resample, loans and squared errors in each range.

    A record is drawn as often in a resample as a random number says that depends on its id alone. So all models
    see the same resamples, and neither the order of rows nor their place matters.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            pds, labels = batch["estimated_pd"].to_numpy(), batch["defaulted"].to_numpy()
            ranges = np.searchsorted(edges, pds)
            for model, record, pd, label, place in zip(batch["model_name"].to_pylist(), batch["record_id"].to_pylist(), pds, labels, ranges, strict=True):
                times = np.random.default_rng([seed, record % (1 << 63)]).poisson(1.0, resamples)
                sums = totals.setdefault(model, np.zeros((len(edges) + 1, 3, resamples)))
                sums[place, 0 if label == 1 else 1] += times
                sums[place, 2] += times * (pd - label) ** 2
        for model, sums in totals.items():
            used = np.flatnonzero(sums.any(axis=(1, 2)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([model] * len(used)), pa.array(used, pa.int32()), *(pa.array(list(sums[used, i]), pa.list_(pa.float64())) for i in range(3))],
                ["model_name", "score_range", "defaults", "repaid", "squares"],
            )

    columns = "model_name string, score_range int, defaults array<double>, repaid array<double>, squares array<double>"
    return labelled.select("model_name", "record_id", "estimated_pd", "defaulted").mapInArrow(run, columns)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _ratio(a: np.ndarray, b: np.ndarray, otherwise: float) -> np.ndarray:
    return np.divide(a, b, out=np.full(len(a), otherwise), where=b > 0)


def resampled_metrics(labelled: DataFrame, resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """``(model_name, resample, metric, value)``: each metric in each bootstrap resample of the records.

    A resample draws every record a Poisson-distributed number of times with mean one, which for many records
    is as drawing them with replacement. One pass over the loans serves all resamples.
    """
    shares = [i / SCORE_RANGES for i in range(1, SCORE_RANGES)]
    found = labelled.agg(F.percentile_approx("estimated_pd", shares, 10_000)).first()[0] or []
    edges = np.unique([*found, 0.5])
    half = int(np.searchsorted(edges, 0.5))

    def added(key: tuple, group: pa.Table) -> pa.Table:
        sums = [pa.array([_matrix(group[name], resamples).sum(axis=0)], pa.list_(pa.float64())) for name in ("defaults", "repaid", "squares")]
        return pa.table([pa.array([key[0].as_py()]), pa.array([key[1].as_py()], pa.int32()), *sums], ["model_name", "score_range", "defaults", "repaid", "squares"])

    def measured(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("score_range", "descending")])
        bad, good = _matrix(group["defaults"], resamples), _matrix(group["repaid"], resamples)
        flagged = group["score_range"].to_numpy() > half
        defaults, repaid = bad.sum(axis=0), good.sum(axis=0)
        hits, alarms = bad[flagged].sum(axis=0), good[flagged].sum(axis=0)
        above = bad.cumsum(axis=0) - bad / 2
        precision, recall = _ratio(hits, hits + alarms, 0.0), _ratio(hits, defaults, 0.0)
        drawn = defaults + repaid
        values = [
            _ratio((good * above).sum(axis=0), defaults * repaid, np.nan),
            _ratio(hits + repaid - alarms, drawn, np.nan),
            precision,
            recall,
            _ratio(2 * precision * recall, precision + recall, 0.0),
            _ratio(_matrix(group["squares"], resamples).sum(axis=0), drawn, np.nan),
        ]
        # Without a single loan in a resample no metric has a value there.
        values = [np.where(drawn > 0, v, np.nan) for v in values]
        names = pa.array([key[0].as_py()] * resamples)
        return pa.table([names, pa.array(np.arange(resamples)), *(pa.array(v, from_pandas=True) for v in values)], ["model_name", "resample", *METRICS])

    drawn = _drawn(labelled, edges, resamples, seed)
    summed = drawn.groupBy("model_name", "score_range").applyInArrow(added, drawn.schema)
    columns = ", ".join(f"{m} double" for m in METRICS)
    wide = summed.groupBy("model_name").applyInArrow(measured, f"model_name string, resample long, {columns}")
    return wide.unpivot(["model_name", "resample"], METRICS, "metric", "value").where(F.col("value").isNotNull())


def metric_confidence(labelled: DataFrame, resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """One row per model and metric: its value, the range that holds 95 % of its values over bootstrap resamples,
    and the share of resamples in which the model is best. ``labelled`` is read several times, so pass it stored."""
    values = resampled_metrics(labelled, resamples, seed)
    order = F.when(F.col("metric") == "brier", F.col("value")).otherwise(-F.col("value"))
    first = Window.partitionBy("metric", "resample").orderBy(order, "model_name")
    ranked = values.withColumn("best", (F.row_number().over(first) == 1).cast("int"))
    spread = ranked.groupBy("model_name", "metric").agg(
        F.percentile("value", 0.025).alias("low"), F.percentile("value", 0.975).alias("high"), (F.sum("best") / resamples).alias("best_share")
    )
    whole = model_leaderboard(labelled).withColumnRenamed("auc", "roc_auc").unpivot("model_name", METRICS, "metric", "value")
    return whole.join(spread, ["model_name", "metric"], "left").select("model_name", "metric", "value", "low", "high", "best_share")
