"""Jobs of the coded-book modelling workflow: load, ingest and validate
requests, split, preprocess, train, cross-validate, publish, score, explain."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.functions.columns import count_if
from loanlens.operators import evaluation as E
from loanlens.operators import explain as X
from loanlens.operators import prep as PR
from loanlens.operators import quality as Q
from loanlens.operators import training as TR
from loanlens.operators.approval_paths import approval_paths
from loanlens.operators.decisions import RiskPolicy, apply_risk_policy
from loanlens.session import new_output_path, stored
from loanlens.sources import loan_book as LB
from loanlens.sources import requests as RQ
from loanlens.sources.tables import Tables, table_path

# ---------------------------------------------------------------- sources and validation


def run_load_loan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the coded book with its declared schema, refuse missing columns,
    write it as a typed table and return that table."""
    book = LB.load_loan_table(spark, table_path(tables_dir, "coded_applicants"))
    out = LB.write_typed_table(book, new_output_path(spark, "coded_book"))
    return spark.read.parquet(out)


LOAD_LOAN_TABLE_SQL = "SELECT " + ", ".join([spec.CODED_ID] + spec.CODED_FIELDS + [spec.LABEL]) + " FROM coded_applicants"


def run_ingest_json_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of all requests; the raw bodies of unreadable ones go to a side table."""
    requests = Tables(spark, tables_dir).score_requests
    RQ.unreadable_requests(requests).write.parquet(new_output_path(spark, "unreadable_requests"))
    return RQ.ingest_json_applications(requests)


def validated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate_requests(RQ.parse_requests(Tables(spark, tables_dir).score_requests))


def run_validate_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every request; write the valid ones as typed rows and the rest,
    with raw body and errors, to a quarantine (one partitioned write); return
    the verdict per request."""
    path = new_output_path(spark, "validated_requests")
    Q.write_split(validated_requests(spark, tables_dir), path)
    return Q.read_split(spark, path).select("request_id", "is_valid", "errors")


# ---------------------------------------------------------------- split and preprocessing


@dataclass
class PreparedBook:
    rows: DataFrame  # clean rows with split
    prep: PR.Preprocessor
    design: DataFrame  # id, split, defaulted, feature_names, features

    @property
    def train(self) -> DataFrame:
        return self.design.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.design.filter(F.col("split") == "test")


def split_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean coded rows, each in train or test."""
    return PR.stratified_split(Q.clean_coded_rows(Tables(spark, tables_dir).coded_applicants))


def split_retail_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean retail rows, each in train or test."""
    return PR.stratified_split(Q.clean_retail_rows(Tables(spark, tables_dir).retail_loans), id_col=spec.RETAIL_ID)


def prepared(split_rows: DataFrame, book: spec.BookLayout) -> PreparedBook:
    """Fit the preprocessing on the train rows and apply it to all; fits then read the stored rows."""
    rows = stored(split_rows, f"{book.name}_split")
    prep = PR.fit_preprocessor(rows.filter(F.col("split") == "train"), book)
    return PreparedBook(rows, prep, PR.design_rows(rows, prep))


def prepare_book(spark: SparkSession, tables_dir: str) -> PreparedBook:
    return prepared(split_book(spark, tables_dir), spec.CODED_BOOK)


def run_stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_book(spark, tables_dir).select(spec.CODED_ID, spec.LABEL, "split")


def run_split_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.split_balance_report(split_book(spark, tables_dir))


def run_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = prepare_book(spark, tables_dir)
    return PR.standardize_report(book.rows, book.prep)


def run_one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = prepare_book(spark, tables_dir)
    return PR.one_hot_rows(book.rows, book.prep)


def run_preprocess_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_book(spark, tables_dir).design


def run_feature_matrix_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.feature_matrix_audit(prepare_book(spark, tables_dir).design)


# ---------------------------------------------------------------- training


def _logistic(book: PreparedBook):
    return TR.fit_logistic(TR.with_vector(book.train))


def run_train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = prepare_book(spark, tables_dir)
    lr = _logistic(book)
    return X.coefficient_table(spark, book.prep.feature_names, lr.coefficients.toArray().tolist(), lr.intercept)


def _test_predictions(model, book: PreparedBook) -> DataFrame:
    return TR.predict_pd(model, TR.with_vector(book.test), [spec.CODED_ID, spec.LABEL])


def run_train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = prepare_book(spark, tables_dir)
    return _test_predictions(TR.fit_forest(TR.with_vector(book.train)), book)


def run_train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = prepare_book(spark, tables_dir)
    return _test_predictions(TR.fit_boosted(TR.with_vector(book.train)), book)


CV_METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]


# Where many fits run at once, each needs few cores.
SHARED_ROWS_PER_PART = 250_000

FITS = {
    TR.LOGISTIC: TR.fit_logistic,
    TR.FOREST: partial(TR.fit_forest, rows_per_part=SHARED_ROWS_PER_PART),
    TR.BOOSTED: partial(TR.fit_boosted, rows_per_part=SHARED_ROWS_PER_PART),
}


def fits_at_once(rows: int, most: int = 8, least: int = 3, rows_in_memory: int = 8_000_000) -> int:
    """Each tree fit keeps its rows in memory. On a large book a few fits already fill the cluster's cores, and more would
    push each other's rows to disk."""
    return max(least, min(most, rows_in_memory // max(rows, 1)))


def held_out_scores(train_rows: DataFrame, book: spec.BookLayout, fits: dict[str, Callable], k: int = 5) -> DataFrame:
    """PD of every train row from each model, fitted with its preprocessing on the folds that do not hold the row."""
    folded = stored(PR.assign_folds(train_rows, k, id_col=book.id_col), f"{book.name}_folds")
    keep = [book.id_col, spec.LABEL]

    def fold_inputs(fold: int) -> tuple[DataFrame, DataFrame]:
        fit_rows = folded.filter(F.col("cv_fold") != fold)
        prep = PR.fit_preprocessor(fit_rows, book)
        held = folded.filter(F.col("cv_fold") == fold)
        return TR.with_vector(PR.design_rows(fit_rows, prep)), TR.with_vector(PR.design_rows(held, prep))

    def fold_scores(task: tuple[int, str]) -> DataFrame:
        fold, name = task
        fit_vec, held_vec = inputs[fold]
        scores = TR.predict_pd(fits[name](fit_vec), held_vec, keep)
        return scores.select(F.lit(name).alias("model_name"), F.lit(fold).alias("fold"), *keep, "pd")

    # Every (fold, model) fit is independent; like CrossValidator's parallelism,
    # they are submitted as concurrent Spark jobs from a small thread pool.
    with ThreadPoolExecutor(max_workers=fits_at_once(folded.count())) as pool:
        inputs = dict(zip(range(k), pool.map(fold_inputs, range(k))))
        # The boosted models take longest, so they start first and the short fits fill the gaps.
        names = sorted(fits, key=lambda name: name != TR.BOOSTED)
        scores = list(pool.map(fold_scores, [(fold, name) for name in names for fold in range(k)]))
    return stored(reduce(DataFrame.unionByName, scores), f"{book.name}_held_out")


def run_stratified_cross_validation(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each fold, refit preprocessing and all three models on the other
    folds and score the held-out fold; report mean and population deviation."""
    train = split_book(spark, tables_dir).filter(F.col("split") == "train")
    scores = held_out_scores(train, spec.CODED_BOOK, FITS, k)
    keys = ["model_name", "fold"]
    mets = E.classification_metrics(scores, keys, spec.LABEL, "pd").join(
        E.roc_auc(scores, keys, spec.LABEL, "pd").select(*keys, F.col("auc").alias("roc_auc")), keys
    )
    long = mets.unpivot(keys, CV_METRICS, "metric", "value")
    return long.groupBy("model_name", "metric").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def publish(spark: SparkSession, tables_dir: str) -> tuple[PreparedBook, TR.ScoringBundle, str]:
    """Fit the serving bundle on the book's training split and save it under a new path."""
    book = prepare_book(spark, tables_dir)
    bundle = TR.ScoringBundle.fit(book.rows.filter(F.col("split") == "train"), book.prep)
    return book, bundle, bundle.save(spark, new_output_path(spark, "scoring_bundle"))


def run_train_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split, fit the preprocessor and logistic model on train, save the bundle,
    and return its one-row model card with the test ROC AUC."""
    book, bundle, _ = publish(spark, tables_dir)
    test_rows = book.rows.filter(F.col("split") == "test")
    scored = bundle.probabilities(test_rows, spec.CODED_ID).join(test_rows.select(spec.CODED_ID, spec.LABEL), spec.CODED_ID)
    auc = E.roc_auc(scored.withColumn("model_name", F.lit(TR.LOGISTIC)), ["model_name"], spec.LABEL, "pd")
    counts = book.rows.agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("long").alias("n_test"),
    )
    c = bundle.card
    return counts.join(auc.select("auc"), how="inner").select(
        F.lit(c["model_name"]).alias("model_name"),
        F.lit(c["model_version"]).alias("model_version"),
        "n_train",
        "n_test",
        F.lit(c["n_features"]).alias("n_features"),
        F.array(*[F.lit(x) for x in c["classes"]]).alias("classes"),
        F.lit(c["seed"]).alias("seed"),
        F.lit(c["iterations"]).alias("iterations"),
        F.lit(c["converged"]).alias("converged"),
        F.lit(c["score_formula"]).alias("score_formula"),
        F.lit(c["calibrated"]).alias("calibrated"),
        F.col("auc").alias("test_auc"),
    )


RETAIL_POLICY = RiskPolicy(low_cutoff=0.15, medium_cutoff=0.40)


def run_retail_credit_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the retail default model, then score and decide every clean loan of the retail book."""
    book = prepared(split_retail_book(spark, tables_dir), spec.RETAIL_BOOK)
    bundle = TR.ScoringBundle.fit(book.rows.filter(F.col("split") == "train"), book.prep)
    bundle.save(spark, new_output_path(spark, "retail_bundle"))
    scored = TR.positive_probability(bundle.pipeline.transform(book.rows))
    return apply_risk_policy(scored, "pd", RETAIL_POLICY, score_digits=2).select(
        spec.RETAIL_ID,
        "split",
        F.col(spec.LABEL).cast("int").alias(spec.LABEL),
        F.bround("pd", 4).alias("estimated_pd"),
        "risk_score",
        "risk_tier",
        "decision",
    )


RETAIL_FITS = {
    TR.LOGISTIC: TR.fit_logistic,
    TR.FOREST: partial(TR.fit_forest, trees=200, depth=4, id_col=spec.RETAIL_ID, rows_per_part=SHARED_ROWS_PER_PART),
    TR.BOOSTED: partial(
        TR.fit_boosted, depth=3, rate=0.05, row_share=0.8, feature_share=0.8, id_col=spec.RETAIL_ID,
        rows_per_part=SHARED_ROWS_PER_PART,
    ),
}


def compare_models(split_rows: DataFrame, layout: spec.BookLayout, fits: dict[str, Callable]) -> DataFrame:
    """One row per model of a book: cross-validated AUC on the train rows, and metrics on the test rows."""
    book = prepared(split_rows, layout)
    train_vec, test_vec = TR.with_vector(book.train), TR.with_vector(book.test)
    keep = [layout.id_col, spec.LABEL]
    # The fits on all train rows run one by one beside those on the folds, which fill the cores they leave idle.
    with ThreadPoolExecutor(max_workers=1) as beside:
        fitted = beside.submit(lambda: {name: fit(train_vec) for name, fit in fits.items()})
        folds = held_out_scores(book.rows.filter(F.col("split") == "train"), layout, fits)
        models = fitted.result()
    tested = stored(
        reduce(
            DataFrame.unionByName,
            [TR.predict_pd(m, test_vec, keep).withColumn("model_name", F.lit(name)) for name, m in models.items()],
        ),
        f"{layout.name}_test_scores",
    )
    board = E.model_leaderboard(tested.withColumn("fold", F.lit(0)), score_col="pd").drop("cv_auc_mean", "cv_auc_std")
    cv = E.roc_auc(folds, ["model_name", "fold"], score_col="pd").groupBy("model_name").agg(
        F.avg("auc").alias("cv_auc_mean"), F.stddev_pop("auc").alias("cv_auc_std")
    )
    sizes = book.rows.agg(
        count_if(F.col("split") == "train").alias("n_train"), count_if(F.col("split") == "test").alias("n_test")
    ).first()
    return board.join(cv, "model_name").join(E.average_precision(tested, score_col="pd"), "model_name").select(
        F.lit(layout.name).alias("dataset"),
        "model_name",
        F.lit(sizes.n_train).cast("long").alias("n_train"),
        F.lit(sizes.n_test).cast("long").alias("n_test"),
        F.lit(book.prep.width).alias("n_features"),
        "cv_auc_mean",
        "cv_auc_std",
        "accuracy",
        "precision",
        "recall",
        "f1",
        F.col("auc").alias("roc_auc"),
        "average_precision",
        "brier",
        "auc_rank",
    )


def run_model_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three default models on each labelled book, side by side; the books' rows are never pooled."""
    books = [
        (split_book(spark, tables_dir), spec.CODED_BOOK, FITS),
        (split_retail_book(spark, tables_dir), spec.RETAIL_BOOK, RETAIL_FITS),
    ]
    with ThreadPoolExecutor(max_workers=len(books)) as pool:
        coded, retail = pool.map(lambda book: compare_models(*book), books)
    return coded.unionByName(retail)


def run_model_bundle_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every valid book record with the in-memory bundle and with the
    bundle reloaded (and verified) from storage."""
    _, bundle, root = publish(spark, tables_dir)
    reloaded = TR.ScoringBundle.load(spark, root)
    rows = Q.valid_coded_rows(Tables(spark, tables_dir).coded_applicants).select(spec.CODED_ID, *spec.CODED_FIELDS)
    a = bundle.probabilities(rows, spec.CODED_ID).select(spec.CODED_ID, F.col("pd").alias("pd_saved"))
    b = reloaded.probabilities(rows, spec.CODED_ID).select(spec.CODED_ID, F.col("pd").alias("pd_reloaded"))
    return a.join(b, spec.CODED_ID)


def run_score_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a bundle, load it once, validate requests, quarantine invalid
    ones with their errors, score the valid ones and write the scored table."""
    _, _, root = publish(spark, tables_dir)
    bundle = TR.ScoringBundle.load(spark, root)
    valid, _ = Q.write_split(validated_requests(spark, tables_dir), new_output_path(spark, "validated_requests"))
    out = new_output_path(spark, "scored_requests")
    bundle.score(valid, "request_id").write.parquet(out)
    return spark.read.parquet(out)


def run_scored_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = Tables(spark, tables_dir).score_log
    return Q.scored_table_audit(log, apply_risk_policy(log))


SCORED_TABLE_AUDIT_SQL = """
WITH s AS (
  SELECT estimated_pd AS p,
         CASE WHEN ok THEN round_even((1 - estimated_pd) * 100, 4) END AS sc,
         CASE WHEN ok THEN CASE WHEN estimated_pd < 0.20 THEN 'LOW' WHEN estimated_pd < 0.45 THEN 'MEDIUM' ELSE 'HIGH' END END AS t,
         CASE WHEN ok THEN CASE WHEN estimated_pd < 0.20 THEN 'APPROVE' WHEN estimated_pd < 0.45 THEN 'MANUAL REVIEW' ELSE 'REJECT' END END AS d,
         ok
  FROM (SELECT *, coalesce(estimated_pd IS NOT NULL AND NOT isnan(estimated_pd) AND estimated_pd >= 0 AND estimated_pd <= 1, false) AS ok
        FROM score_log)),
g AS (
  SELECT count(*) FILTER (WHERE NOT ok) AS pd_in_range,
         count(*) FILTER (WHERE NOT coalesce(sc >= 0 AND sc <= 100, false)) AS score_in_range,
         count(*) FILTER (WHERE NOT coalesce(abs(sc - (1.0 - p) * 100) <= 0.01, false)) AS score_formula,
         count(*) FILTER (WHERE NOT coalesce(t IN ('LOW', 'MEDIUM', 'HIGH'), false)) AS legal_tier,
         count(*) FILTER (WHERE NOT coalesce(d IN ('APPROVE', 'MANUAL REVIEW', 'REJECT'), false)) AS legal_decision,
         count(*) FILTER (WHERE NOT coalesce((t = 'LOW' AND d = 'APPROVE') OR (t = 'MEDIUM' AND d = 'MANUAL REVIEW')
                                             OR (t = 'HIGH' AND d = 'REJECT'), false)) AS tier_decision_agree,
         count(*) FILTER (WHERE p IS NULL OR sc IS NULL OR t IS NULL OR d IS NULL) AS no_nulls,
         0::BIGINT AS row_count_preserved
  FROM s)
SELECT 'pd_in_range' AS gate, pd_in_range AS violations, pd_in_range = 0 AS passed FROM g
UNION ALL SELECT 'score_in_range', score_in_range, score_in_range = 0 FROM g
UNION ALL SELECT 'score_formula', score_formula, score_formula = 0 FROM g
UNION ALL SELECT 'legal_tier', legal_tier, legal_tier = 0 FROM g
UNION ALL SELECT 'legal_decision', legal_decision, legal_decision = 0 FROM g
UNION ALL SELECT 'tier_decision_agree', tier_decision_agree, tier_decision_agree = 0 FROM g
UNION ALL SELECT 'no_nulls', no_nulls, no_nulls = 0 FROM g
UNION ALL SELECT 'row_count_preserved', row_count_preserved, row_count_preserved = 0 FROM g
"""


def run_decode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.decode_categories(Tables(spark, tables_dir).coded_applicants)


# ---------------------------------------------------------------- explanations


def run_coefficient_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.coefficient_ranking(run_train_logistic(spark, tables_dir))


def _trees(spark: SparkSession, book: PreparedBook):
    train_vec = TR.with_vector(book.train)
    # The boosted fit takes longest and leaves cores idle between its rounds.
    with ThreadPoolExecutor(max_workers=2) as pool:
        boosted, forest = (fit.result() for fit in (pool.submit(TR.fit_boosted, train_vec), pool.submit(TR.fit_forest, train_vec)))
    f_nodes = TR.read_trees(spark, forest, new_output_path(spark, "forest"), "forest")
    b_nodes = TR.read_trees(spark, boosted, new_output_path(spark, "boosted"), "boosted")
    return forest, boosted, f_nodes, b_nodes


def run_tree_importance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = prepare_book(spark, tables_dir)
    forest, _, _, b_nodes = _trees(spark, book)
    names = book.prep.feature_names
    return X.importance_ranking(spark, names, forest.featureImportances.toArray().tolist(), X.total_gain(b_nodes, len(names)))


def _linear_shap(spark: SparkSession, book: PreparedBook) -> DataFrame:
    lr = _logistic(book)
    means = X.feature_means(book.train, book.prep.width)
    return X.linear_shap(book.test, book.prep.feature_names, lr.coefficients.toArray().tolist(), lr.intercept, means)


def run_linear_shap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _linear_shap(spark, prepare_book(spark, tables_dir))


def _tree_shap(spark: SparkSession, book: PreparedBook) -> DataFrame:
    _, _, f_nodes, b_nodes = _trees(spark, book)
    names = book.prep.feature_names
    forest = X.tree_shap_table(book.test, TR.FOREST, f_nodes, names, scale=1.0 / len(f_nodes))
    boosted = X.tree_shap_table(book.test, TR.BOOSTED, b_nodes, names)
    return forest.unionByName(boosted)


def run_tree_shap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tree_shap(spark, prepare_book(spark, tables_dir))


def run_global_shap_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = prepare_book(spark, tables_dir)
    linear = _linear_shap(spark, book).select(F.lit(TR.LOGISTIC).alias("model_name"), spec.CODED_ID, "feature", "shap")
    trees = _tree_shap(spark, book).select("model_name", spec.CODED_ID, "feature", "shap")
    return X.global_importance(linear.unionByName(trees))


def run_reason_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = prepare_book(spark, tables_dir)
    lr = _logistic(book)
    return X.reason_codes(book.test, book.prep.feature_names, lr.coefficients.toArray().tolist(), X.feature_means(book.train, book.prep.width))


def run_interaction_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of features whose joint effect in the boosted model goes furthest beyond their own, over the test rows."""
    book = prepare_book(spark, tables_dir)
    model = TR.fit_boosted(TR.with_vector(book.train))
    trees = TR.read_trees(spark, model, new_output_path(spark, "boosted"), "boosted")
    return X.interaction_effects(book.test, trees, book.prep.feature_names)


def run_approval_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every applicant of the coded book that the logistic model rejects, the fewest changes that lead to approval."""
    rows = stored(split_book(spark, tables_dir), "coded_split")
    scorer = TR.fit_scorer(rows.where("split = 'train'"), spec.CODED_BOOK)
    if scorer is None:
        raise ValueError("the coded book needs clean rows of both classes")
    return approval_paths(rows, scorer)


def _label_case(field: str) -> str:
    whens = " ".join(
        f"WHEN '{code}' THEN '{label.replace(chr(39), chr(39) * 2)}'" for code, label in spec.CODE_LABELS[field].items()
    )
    return f"CASE {field} {whens} END AS {field}_label"


DECODE_CATEGORIES_SQL = (
    "SELECT "
    + ", ".join(
        [spec.CODED_ID]
        + [x for f in spec.CODED_FIELDS for x in ([f, _label_case(f)] if f in spec.CODE_LABELS else [f])]
        + [spec.LABEL]
    )
    + " FROM coded_applicants"
)
