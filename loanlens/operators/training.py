"""Model fitting, the scoring bundle, and reading fitted trees.

Fits are MLlib estimators on a vector column built from the design array.
Only coefficients, tree nodes and other model-sized results reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.operators.decisions import apply_risk_policy
from loanlens.operators.prep import SEED, Preprocessor, fit_preprocessor

LOGISTIC, FOREST, BOOSTED = "logistic_regression", "random_forest", "boosted_trees"
SCORE_FORMULA = "risk_score = round((1 - pd) * 100, 4)"


def with_vector(design: DataFrame, col: str = "features", out: str = "vec") -> DataFrame:
    return design.withColumn(out, array_to_vector(F.col(col)))


def positive_probability(scored: DataFrame, col: str = "probability") -> DataFrame:
    return scored.withColumn("pd", vector_to_array(F.col(col))[1])


def logistic_estimator(n_train: int, C: float = 1.0, max_iter: int = 1000, features_col: str = "vec") -> LogisticRegression:
    """L2 logistic regression minimising summed log-loss + ||w||^2 / (2C): MLlib
    averages the loss, so regParam = 1 / (C n); no internal standardisation."""
    return LogisticRegression(
        featuresCol=features_col,
        labelCol=spec.LABEL,
        regParam=1.0 / (C * n_train),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-10,
    )


def fit_logistic(train_vec: DataFrame, C: float = 1.0, max_iter: int = 1000) -> LogisticRegressionModel:
    n = train_vec.count()
    return logistic_estimator(n, C, max_iter).fit(train_vec.withColumn(spec.LABEL, F.col(spec.LABEL).cast("double")))


@dataclass
class LogisticScorer:
    """A fitted logistic model with its preprocessing, applied as one column expression."""

    prep: Preprocessor
    model: LogisticRegressionModel

    def pd(self) -> Column:
        """Null where a numeric input is null."""
        log_odds = F.lit(float(self.model.intercept))
        for weight, value in zip(self.model.coefficients.toArray(), [*self.prep.scaled(), *self.prep.indicators()]):
            log_odds = log_odds + F.lit(float(weight)) * value
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))


def fit_scorer(train: DataFrame, book: spec.BookLayout) -> LogisticScorer | None:
    """Preprocessing and logistic model of the train rows; none where they lack a class."""
    if train.select(spec.LABEL).distinct().count() < 2:
        return None
    prep = fit_preprocessor(train, book)
    return LogisticScorer(prep, fit_logistic(train.select(spec.LABEL, array_to_vector(prep.features()).alias("vec"))))


def balanced_weights(train: DataFrame, label_col: str = spec.LABEL) -> DataFrame:
    """Adds weight n / (2 x class count) per row."""
    counts = {r[label_col]: r["n"] for r in train.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    w = F.lit(None).cast("double")
    for cls, c in counts.items():
        w = F.when(F.col(label_col) == cls, F.lit(n / (2.0 * c))).otherwise(w)
    return train.withColumn("weight", w)


def in_steady_order(rows: DataFrame, id_col: str = spec.CODED_ID, rows_per_part: int = 50_000) -> DataFrame:
    """Rows dealt by id into a number of parts that follows only their count, in order of id. Tree fits
    draw samples by part and position, so the same rows and seed then give the same model on any cluster.
    Boosting starts hundreds of short jobs on every part: small parts spread a single fit over more cores, large ones
    spend less time on starting tasks where many fits share the cores."""
    parts = max(1, -(-rows.count() // rows_per_part))
    return rows.repartition(parts, id_col).sortWithinPartitions(id_col)


@contextmanager
def tree_input(train_vec: DataFrame, id_col: str, rows_per_part: int) -> Iterator[DataFrame]:
    """Label and vector of the train rows in steady order. A tree fit reads them several times before it has its own
    binned copy in memory, so they are dealt and sorted once and kept on the executors' disks until the fit ends."""
    columns = train_vec.select(id_col, F.col(spec.LABEL).cast("double").alias(spec.LABEL), "vec")
    rows = in_steady_order(columns, id_col, rows_per_part).persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def fit_forest(
    train_vec: DataFrame,
    trees: int = 100,
    depth: int = 6,
    seed: int = SEED,
    id_col: str = spec.CODED_ID,
    rows_per_part: int = 50_000,
) -> RandomForestClassificationModel:
    rf = RandomForestClassifier(
        featuresCol="vec", labelCol=spec.LABEL, weightCol="weight", numTrees=trees, maxDepth=depth,
        featureSubsetStrategy="sqrt", seed=seed,
    )
    with tree_input(train_vec, id_col, rows_per_part) as rows:
        return rf.fit(balanced_weights(rows))


def fit_boosted(
    train_vec: DataFrame,
    rounds: int = 100,
    depth: int = 4,
    rate: float = 0.1,
    seed: int = SEED,
    id_col: str = spec.CODED_ID,
    row_share: float = 1.0,
    feature_share: float = 1.0,
    rows_per_part: int = 50_000,
) -> GBTClassificationModel:
    """``row_share`` and ``feature_share`` are the parts of rows and of features that each tree may use."""
    gbt = GBTClassifier(
        featuresCol="vec", labelCol=spec.LABEL, maxIter=rounds, maxDepth=depth, stepSize=rate, seed=seed,
        subsamplingRate=row_share, featureSubsetStrategy="all" if feature_share == 1 else str(feature_share),
    )
    with tree_input(train_vec, id_col, rows_per_part) as rows:
        return gbt.fit(rows)


def predict_pd(model, rows_vec: DataFrame, keep: list[str]) -> DataFrame:
    return positive_probability(model.transform(rows_vec)).select(*keep, "pd")


# ---------------------------------------------------------------- scoring bundle


class BundleError(RuntimeError):
    """A saved bundle is missing a part or its parts disagree."""


@dataclass
class ScoringBundle:
    """A fitted serving pipeline (preprocessing SQL, vector assembly, model) and
    its model card, saved under one folder as MLlib and JSON parts."""

    pipeline: PipelineModel
    card: dict

    MODEL_DIR = "model"
    CARD_DIR = "card"

    @staticmethod
    def fit(train_rows: DataFrame, prep: Preprocessor, C: float = 1.0, max_iter: int = 1000) -> "ScoringBundle":
        n = train_rows.count()
        cols = prep.column_names()
        pipe = Pipeline(
            stages=[
                prep.sql_transformer(),
                VectorAssembler(inputCols=cols, outputCol="vec"),
                logistic_estimator(n, C, max_iter),
            ]
        )
        fitted = pipe.fit(train_rows.withColumn(spec.LABEL, F.col(spec.LABEL).cast("double")))
        lr = fitted.stages[-1]
        iters = lr.summary.totalIterations
        card = {
            "model_name": LOGISTIC,
            "model_version": "1.0.0",
            "dataset": prep.book.name,
            "n_train": n,
            "n_features": prep.width,
            "feature_names": prep.feature_names,
            "classes": [0, 1],
            "seed": SEED,
            "iterations": iters,
            "converged": iters < max_iter,
            "score_formula": SCORE_FORMULA,
            "calibrated": False,
        }
        return ScoringBundle(fitted, card)

    def save(self, spark: SparkSession, root: str) -> str:
        self.pipeline.write().save(f"{root}/{self.MODEL_DIR}")
        spark.createDataFrame([(json.dumps(self.card),)], "card string").coalesce(1).write.text(f"{root}/{self.CARD_DIR}")
        return root

    @staticmethod
    def load(spark: SparkSession, root: str) -> "ScoringBundle":
        """Load and verify: every part present, a probabilistic model, and the
        preprocessor's width equal to the model's input width."""
        try:
            pipeline = PipelineModel.load(f"{root}/{ScoringBundle.MODEL_DIR}")
        except Exception as exc:
            raise BundleError(f"no loadable model under {root}") from exc
        try:
            card = json.loads(spark.read.text(f"{root}/{ScoringBundle.CARD_DIR}").first()[0])
        except Exception as exc:
            raise BundleError(f"no model card under {root}") from exc
        if len(pipeline.stages) != 3:
            raise BundleError("the pipeline must hold preprocessing, assembly and a model")
        assembler, model = pipeline.stages[1], pipeline.stages[-1]
        if not model.hasParam("probabilityCol"):
            raise BundleError("the model does not yield probabilities")
        width = len(assembler.getInputCols())
        if width != model.numFeatures or width != card.get("n_features"):
            raise BundleError(f"width mismatch: preprocessor {width}, model {model.numFeatures}, card {card.get('n_features')}")
        return ScoringBundle(pipeline, card)

    def probabilities(self, rows: DataFrame, key: str) -> DataFrame:
        """key and pd as the model gives it, not rounded."""
        return positive_probability(self.pipeline.transform(rows)).select(key, "pd")

    def score(self, rows: DataFrame, key: str) -> DataFrame:
        """key, estimated_pd (6 decimals, rounded after the policy), score, tier,
        decision, model and dataset names. Scoring never refits."""
        decided = apply_risk_policy(self.probabilities(rows, key).withColumnRenamed("pd", "estimated_pd"))
        return decided.select(
            key,
            F.bround("estimated_pd", 6).alias("estimated_pd"),
            "risk_score",
            "risk_tier",
            "decision",
            F.lit(self.card["model_name"]).alias("model_name"),
            F.lit(self.card["dataset"]).alias("dataset"),
        )


# ---------------------------------------------------------------- fitted trees


@dataclass
class TreeNodes:
    """Flat arrays of one tree: children (-1 at leaves), split feature and
    threshold, training cover and leaf value."""

    left: list[int]
    right: list[int]
    feature: list[int]
    threshold: list[float]
    cover: list[float]
    value: list[float]
    gain: list[float]


def read_trees(spark: SparkSession, model, path: str, kind: str, saved: bool = False) -> list[TreeNodes]:
    """Nodes of every tree from the model's saved Parquet data (saved to
    ``path`` first unless ``saved``). ``kind`` is 'forest' (leaf value = class-1
    share) or 'boosted' (leaf value = 2 x tree weight x prediction, i.e. log-odds)."""
    if not saved:
        model.write().save(path)
    data = spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
    weights = list(model.treeWeights)
    by_tree: dict[int, list] = {}
    for r in data:
        by_tree.setdefault(r["treeID"], []).append(r["nodeData"])
    out = []
    for tid in sorted(by_tree):
        nodes = sorted(by_tree[tid], key=lambda n: n["id"])
        idx = {n["id"]: i for i, n in enumerate(nodes)}
        left, right, feat, thr, cover, value, gain = [], [], [], [], [], [], []
        for n in nodes:
            stats = list(n["impurityStats"])
            is_leaf = n["leftChild"] < 0
            left.append(-1 if is_leaf else idx[n["leftChild"]])
            right.append(-1 if is_leaf else idx[n["rightChild"]])
            feat.append(-1 if is_leaf else n["split"]["featureIndex"])
            thr.append(0.0 if is_leaf else float(n["split"]["leftCategoriesOrThreshold"][0]))
            if kind == "forest":
                total = sum(stats)
                cover.append(total)
                value.append(stats[1] / total if total > 0 else 0.0)
            else:
                cover.append(stats[0])
                value.append(2.0 * weights[tid] * n["prediction"])
            gain.append(0.0 if is_leaf else float(n["gain"]))
        out.append(TreeNodes(left, right, feat, thr, cover, value, gain))
    return out
