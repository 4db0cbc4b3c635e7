"""Model evaluation over a predictions table (group keys, label, PD).

Everything is a grouped aggregate, so one pass covers every model (and fold).
Curves need running sums over distinct scores; those come from the bucketed
``running_totals`` helper rather than a window spanning a whole model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import count_if, pct, ratio_or_zero, safe_ratio
from loanlens.functions.ranking import running_totals

THRESHOLDS = [0.2, 0.3, 0.4, 0.5, 0.6, 0.7]


def _f1(p: Column, r: Column) -> Column:
    return ratio_or_zero(F.lit(2.0) * p * r, p + r)


def confusion_counts(
    preds: DataFrame,
    group_cols: Sequence[str] = ("model_name",),
    label_col: str = "defaulted",
    score_col: str = "estimated_pd",
    threshold: float = 0.5,
) -> DataFrame:
    """tn, fp, fn, tp and rows per group; predicted default when score > threshold."""
    y, yhat = F.col(label_col) == 1, F.col(score_col) > threshold
    return preds.groupBy(*group_cols).agg(
        count_if(~y & ~yhat).alias("tn"),
        count_if(~y & yhat).alias("fp"),
        count_if(y & ~yhat).alias("fn"),
        count_if(y & yhat).alias("tp"),
        F.count(F.lit(1)).alias("rows"),
    )


def confusion_matrix(preds: DataFrame, group_cols=("model_name",), label_col="defaulted", score_col="estimated_pd", threshold=0.5) -> DataFrame:
    c = confusion_counts(preds, group_cols, label_col, score_col, threshold)
    errors = F.col("fp") + F.col("fn")
    return c.select(
        *group_cols,
        "tn",
        "fp",
        "fn",
        "tp",
        errors.alias("errors"),
        pct(errors, F.col("rows")).alias("error_pct"),
        pct(F.col("fn"), F.col("fn") + F.col("tp")).alias("miss_pct"),
        pct(F.col("fp"), F.col("tn") + F.col("fp")).alias("false_alarm_pct"),
    )


def metrics_from_counts(c: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    precision = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        *group_cols,
        ratio_or_zero(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
    )


def classification_metrics(preds: DataFrame, group_cols=("model_name",), label_col="defaulted", score_col="estimated_pd", threshold=0.5) -> DataFrame:
    return metrics_from_counts(confusion_counts(preds, group_cols, label_col, score_col, threshold), list(group_cols))


def classification_report(preds: DataFrame, group_cols=("model_name",), label_col="defaulted", score_col="estimated_pd", threshold=0.5) -> DataFrame:
    """Five rows per group: classes '0' and '1', accuracy, macro and weighted averages."""
    c = confusion_counts(preds, group_cols, label_col, score_col, threshold)
    tp, tn, fp, fn, n = (F.col(x) for x in ("tp", "tn", "fp", "fn", "rows"))
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    s0, s1 = tn + fp, tp + fn
    acc = ratio_or_zero(tp + tn, n)

    def wavg(a: Column, b: Column) -> Column:
        return ratio_or_zero(a * s0 + b * s1, n)

    null = F.lit(None).cast("double")
    def row(label: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = [
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    ]
    return c.select(*group_cols, F.inline(F.array(*rows)))


def score_counts(preds: DataFrame, group_cols: Sequence[str], label_col: str, score_col: str) -> DataFrame:
    """One row per group and distinct score: pos, neg, one (=1), with running
    totals cum_pos, cum_neg, cum_one (the point index) in descending score order,
    plus the group's positives and negatives."""
    group_cols = list(group_cols)
    per_score = preds.groupBy(*group_cols, F.col(score_col).alias("threshold")).agg(
        count_if(F.col(label_col) == 1).alias("pos"),
        count_if(F.col(label_col) != 1).alias("neg"),
    ).withColumn("one", F.lit(1).cast("long"))
    totals = per_score.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives")
    )
    cum = running_totals(per_score, group_cols, "threshold", ["pos", "neg", "one"], descending=True)
    return cum.join(totals, group_cols)


def roc_curve(preds: DataFrame, group_cols=("model_name",), label_col="defaulted", score_col="estimated_pd") -> DataFrame:
    group_cols = list(group_cols)
    sc = score_counts(preds, group_cols, label_col, score_col)
    points = sc.select(
        *group_cols,
        F.col("cum_one").cast("int").alias("point"),
        "threshold",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        safe_ratio(F.col("cum_pos"), F.col("positives")).alias("tpr"),
        safe_ratio(F.col("cum_neg"), F.col("negatives")).alias("fpr"),
    )
    origin = preds.select(*group_cols).distinct().select(
        *group_cols,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(0.0).alias("tpr"),
        F.lit(0.0).alias("fpr"),
    )
    return origin.unionByName(points)


def auc_from_counts(sc: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Exact AUC: (pairs ranked right + half the tied pairs) / (P x N), summed as
    whole numbers of half-pairs so the result does not depend on summation order."""
    pos_above = F.col("cum_pos") - F.col("pos")
    half_pairs = F.col("neg").cast("decimal(19,0)") * (F.lit(2) * pos_above + F.col("pos")).cast("decimal(18,0)")
    agg = sc.groupBy(*group_cols).agg(
        F.first("positives").alias("positives"),
        F.first("negatives").alias("negatives"),
        F.sum(half_pairs).alias("_half"),
    )
    return agg.select(
        *group_cols,
        "positives",
        "negatives",
        safe_ratio(F.col("_half"), F.lit(2.0) * F.col("positives") * F.col("negatives")).alias("auc"),
    )


def roc_auc(preds: DataFrame, group_cols=("model_name",), label_col="defaulted", score_col="estimated_pd") -> DataFrame:
    return auc_from_counts(score_counts(preds, group_cols, label_col, score_col), list(group_cols))


def precision_recall_curve(preds: DataFrame, group_cols=("model_name",), label_col="defaulted", score_col="estimated_pd") -> DataFrame:
    sc = score_counts(preds, group_cols, label_col, score_col)
    return sc.select(
        *group_cols,
        F.col("cum_one").cast("int").alias("point"),
        "threshold",
        safe_ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        safe_ratio(F.col("cum_pos"), F.col("positives")).alias("recall"),
        safe_ratio(F.col("positives"), F.col("positives") + F.col("negatives")).alias("baseline"),
    )


def average_precision(preds: DataFrame, group_cols=("model_name",), label_col="defaulted", score_col="estimated_pd") -> DataFrame:
    """Step-wise sum of recall gain x precision over the distinct scores."""
    group_cols = list(group_cols)
    sc = score_counts(preds, group_cols, label_col, score_col)
    step = F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    return sc.groupBy(*group_cols).agg(
        safe_ratio(F.sum(step), F.first("positives")).alias("average_precision")
    )


def calibration_report(preds: DataFrame, group_cols=("model_name",), label_col="defaulted", score_col="estimated_pd", n_bins: int = 5) -> DataFrame:
    """Bin 0 is the whole group (with the Brier score); bins 1..n_bins are
    right-closed equal-width PD bins, bin 1 also holding 0. Empty bins are absent."""
    group_cols = list(group_cols)
    p = F.col(score_col)
    y = F.col(label_col).cast("double")
    bin_no = F.lit(n_bins)
    for b in range(n_bins - 1, 0, -1):
        bin_no = F.when(p <= F.lit(b / n_bins), F.lit(b)).otherwise(bin_no)
    binned = preds.select(*group_cols, p.alias("_p"), y.alias("_y"), bin_no.alias("bin"))
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg("_p").alias("mean_pd"),
        F.avg("_y").alias("observed_rate"),
        F.avg((F.col("_p") - F.col("_y")) * (F.col("_p") - F.col("_y"))).alias("_brier"),
    ]
    rolled = binned.rollup(*group_cols, "bin").agg(*aggs, F.grouping_id().alias("_gid"))
    level = rolled.filter(F.col("_gid") <= 1)
    whole = F.col("_gid") == 1
    return level.select(
        *group_cols,
        F.when(whole, F.lit(0)).otherwise(F.col("bin")).cast("int").alias("bin"),
        "n",
        "mean_pd",
        "observed_rate",
        F.abs(F.col("mean_pd") - F.col("observed_rate")).alias("abs_gap"),
        F.when(whole, F.col("_brier")).alias("brier"),
    )


def threshold_sweep(preds: DataFrame, group_cols=("model_name",), label_col="defaulted", score_col="estimated_pd", thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """All thresholds from one pass of conditional counts (no row fan-out)."""
    group_cols = list(group_cols)
    y, p = F.col(label_col) == 1, F.col(score_col)
    aggs = [F.count(F.lit(1)).alias("_rows"), count_if(y).alias("_pos")]
    for i, t in enumerate(thresholds):
        aggs += [count_if(p >= t).alias(f"_k{i}"), count_if((p >= t) & y).alias(f"_tp{i}")]
    per = preds.groupBy(*group_cols).agg(*aggs)
    rows = []
    for i, t in enumerate(thresholds):
        k, tp = F.col(f"_k{i}"), F.col(f"_tp{i}")
        prec, rec = ratio_or_zero(tp, k), ratio_or_zero(tp, F.col("_pos"))
        rej = pct(k, F.col("_rows"))
        rows.append(
            F.struct(
                F.lit(float(t)).alias("threshold"),
                k.alias("predicted_defaults"),
                prec.alias("precision"),
                rec.alias("recall"),
                _f1(prec, rec).alias("f1"),
                F.bround(F.lit(100.0) - rej, 2).alias("approval_pct"),
                rej.alias("rejection_pct"),
            )
        )
    return per.select(*group_cols, F.inline(F.array(*rows)))


def model_leaderboard(preds: DataFrame, label_col="defaulted", score_col="estimated_pd", fold_col="fold") -> DataFrame:
    """Per model: mean and population deviation of the per-fold AUC (folds with
    both classes), whole-set AUC, threshold-0.5 metrics and Brier; ranked by AUC."""
    fold_auc = roc_auc(preds, ["model_name", fold_col], label_col, score_col).filter(
        (F.col("positives") > 0) & (F.col("negatives") > 0)
    )
    cv = fold_auc.groupBy("model_name").agg(
        F.avg("auc").alias("cv_auc_mean"), F.stddev_pop("auc").alias("cv_auc_std")
    )
    whole = roc_auc(preds, ["model_name"], label_col, score_col).select("model_name", "auc")
    mets = classification_metrics(preds, ["model_name"], label_col, score_col)
    brier = preds.groupBy("model_name").agg(
        F.avg((F.col(score_col) - F.col(label_col)) * (F.col(score_col) - F.col(label_col))).alias("brier")
    )
    board = whole.join(cv, "model_name", "left").join(mets, "model_name").join(brier, "model_name")
    order = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("model_name"))
    return board.select(
        "model_name",
        "cv_auc_mean",
        "cv_auc_std",
        "auc",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "brier",
        F.row_number().over(order).cast("int").alias("auc_rank"),
    ).withColumn("is_best", F.col("auc_rank") == 1)
