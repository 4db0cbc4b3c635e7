"""Risk policy boundaries and evaluation metrics on small hand-built tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import decisions as D
from loanlens.operators import evaluation as E


def _scores(spark, rows):
    return spark.createDataFrame(rows, "model_name string, defaulted int, estimated_pd double")


def test_tier_boundaries(spark):
    pds = [0.0, 0.19, 0.20, 0.30, 0.44, 0.45, 1.0]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pds)], "score_id long, estimated_pd double")
    got = {r.score_id: (r.risk_tier, r.decision) for r in D.apply_risk_policy(df).collect()}
    want = ["LOW", "LOW", "MEDIUM", "MEDIUM", "MEDIUM", "HIGH", "HIGH"]
    assert [got[i][0] for i in range(len(pds))] == want
    assert {t: d for t, d in got.values()} == {"LOW": "APPROVE", "MEDIUM": "MANUAL REVIEW", "HIGH": "REJECT"}


@pytest.mark.parametrize("bad", [None, float("nan"), float("inf"), float("-inf"), -0.01, 1.2])
def test_invalid_pd_has_no_decision(spark, bad):
    df = spark.createDataFrame([(1, bad)], "score_id long, estimated_pd double")
    r = D.apply_risk_policy(df).first()
    assert (r.risk_score, r.risk_tier, r.decision, r.error) == (None, None, None, "INVALID_PD")


def test_score_formula(spark):
    df = spark.createDataFrame([(1, 0.0168)], "score_id long, estimated_pd double")
    assert D.apply_risk_policy(df).first().risk_score == 98.32


def test_policy_variants_disagree_at_edges(spark):
    # 0.2 is MEDIUM under the served rule, LOW under the rounded inclusive one.
    df = spark.createDataFrame([("m", 0.2), ("m", 0.14), ("m", 0.42)], "model_name string, estimated_pd double")
    rows = {(r.variant, r.risk_tier): (r["count"], r.changed) for r in D.policy_variant_comparison(df).collect()}
    assert rows[("served", "MEDIUM")] == (2, 0)
    assert rows[("rounded", "LOW")] == (2, 1)
    assert rows[("strict", "LOW")][0] == 1 and rows[("strict", "HIGH")] == (1, 1)


def test_segmentation_keeps_empty_tiers(spark):
    df = _scores(spark, [("m", 1, 0.9), ("m", 0, 0.1)])
    rows = {r.risk_tier: r for r in D.portfolio_segmentation(df).collect()}
    assert set(rows) == {"LOW", "MEDIUM", "HIGH"}
    assert rows["MEDIUM"]["count"] == 0 and rows["MEDIUM"].pd_min == 0.0 and rows["MEDIUM"].share_pct == 0.0
    assert rows["HIGH"].observed_default_pct == 100.0


def test_auc_and_average_precision_example(spark):
    df = _scores(spark, [("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)])
    assert E.roc_auc(df).first().auc == pytest.approx(0.75)
    assert round(E.average_precision(df).first().average_precision, 4) == 0.8333


def _brute_auc(y, p):
    pos = [pi for yi, pi in zip(y, p) if yi == 1]
    neg = [pi for yi, pi in zip(y, p) if yi == 0]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def _brute_ap(y, p):
    order = sorted(set(p), reverse=True)
    P = sum(y)
    ap, prev_recall = 0.0, 0.0
    for t in order:
        tp = sum(1 for yi, pi in zip(y, p) if pi >= t and yi == 1)
        fp = sum(1 for yi, pi in zip(y, p) if pi >= t and yi == 0)
        recall = tp / P
        ap += (recall - prev_recall) * tp / (tp + fp)
        prev_recall = recall
    return ap


def test_curves_match_brute_force_with_ties(spark):
    rng = np.random.default_rng(7)
    rows = []
    truth = {}
    for m in ("a", "b"):
        y = rng.integers(0, 2, 400).tolist()
        p = np.round(rng.random(400) * 0.6 + 0.3 * np.array(y), 2).tolist()  # 2 decimals: many ties
        rows += [(m, yi, pi) for yi, pi in zip(y, p)]
        truth[m] = (y, p)
    df = _scores(spark, rows).repartition(5)
    aucs = {r.model_name: r.auc for r in E.roc_auc(df).collect()}
    aps = {r.model_name: r.average_precision for r in E.average_precision(df).collect()}
    for m, (y, p) in truth.items():
        assert aucs[m] == pytest.approx(_brute_auc(y, p), rel=1e-12)
        assert aps[m] == pytest.approx(_brute_ap(y, p), rel=1e-9)
    roc = E.roc_curve(df).filter(F.col("model_name") == "a").orderBy("point").collect()
    assert (roc[0].tpr, roc[0].fpr) == (0.0, 0.0)
    assert (roc[-1].tpr, roc[-1].fpr) == (1.0, 1.0)
    assert all(b.tpr >= a.tpr and b.fpr >= a.fpr for a, b in zip(roc, roc[1:]))
    assert len(roc) == len(set(truth["a"][1])) + 1


def test_confusion_and_metrics(spark):
    df = _scores(spark, [("m", 1, 0.9), ("m", 1, 0.4), ("m", 0, 0.6), ("m", 0, 0.1), ("m", 0, 0.5)])
    c = E.confusion_matrix(df).first()
    assert (c.tn, c.fp, c.fn, c.tp, c.errors) == (2, 1, 1, 1, 2)
    assert (c.error_pct, c.miss_pct, c.false_alarm_pct) == (40.0, 50.0, 33.33)
    m = E.classification_metrics(df).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == (0.6, 0.5, 0.5, 0.5)
    rep = {r.label: r for r in E.classification_report(df).collect()}
    assert rep["0"].support == 3 and rep["1"].support == 2 and rep["accuracy"].f1 == 0.6
    assert rep["macro avg"].precision == pytest.approx((2 / 3 + 0.5) / 2)


def test_zero_denominators_give_zero(spark):
    df = _scores(spark, [("m", 0, 0.1), ("m", 0, 0.2)])
    m = E.classification_metrics(df).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)
    assert E.roc_auc(df).first().auc is None


def test_calibration_bins_are_right_closed(spark):
    df = _scores(spark, [("m", 0, 0.0), ("m", 0, 0.2), ("m", 1, 0.4), ("m", 1, 1.0)])
    rows = {r.bin: r for r in E.calibration_report(df).collect()}
    assert rows[1].n == 2 and rows[2].n == 1 and rows[5].n == 1 and 3 not in rows
    assert rows[0].brier == pytest.approx(np.mean([0.0, 0.04, 0.36, 0.0]))
    assert rows[1].brier is None


def test_threshold_sweep_rates(spark):
    df = _scores(spark, [("m", 1, 0.75), ("m", 0, 0.35), ("m", 0, 0.1), ("m", 1, 0.2)])
    rows = {r.threshold: r for r in E.threshold_sweep(df).collect()}
    assert rows[0.2].predicted_defaults == 3 and rows[0.2].rejection_pct == 75.0 and rows[0.2].approval_pct == 25.0
    assert rows[0.7].precision == 1.0 and rows[0.7].recall == 0.5


def test_leaderboard_ranks_by_auc(spark):
    rows = [("good", y, 0.9 if y else 0.1, f) for f in range(5) for y in (0, 1)] + [
        ("weak", y, 0.4 if y else 0.6, f) for f in range(5) for y in (0, 1)
    ]
    df = spark.createDataFrame(rows, "model_name string, defaulted int, estimated_pd double, fold int")
    board = {r.model_name: r for r in E.model_leaderboard(df).collect()}
    assert board["good"].auc_rank == 1 and board["good"].is_best and board["good"].cv_auc_std == 0.0
    assert board["weak"].auc == 0.0 and not board["weak"].is_best
    assert math.isclose(board["good"].brier, 0.01)
