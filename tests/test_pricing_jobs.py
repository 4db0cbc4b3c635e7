"""Calibration, certainty of metrics, profitable cut-offs, risk bands, expected loss and approval paths."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from loanlens.operators import calibration as C
from loanlens.operators import risk_bands as RB
from loanlens.operators import training as TR
from loanlens.operators.lending_value import expected_loss, loss_by_tier
from loanlens.plans import calibration_jobs as CJ
from loanlens.plans import underwriting_jobs as UJ
from loanlens.sources.tables import Tables
from tests.oracle import assert_matches_sql

SQL_CASES = [(CJ.run_recalibrated_pd, CJ.RECALIBRATED_PD_SQL), (CJ.run_profitable_cutoffs, CJ.PROFITABLE_CUTOFFS_SQL)]
SCORES = "model_name string, record_id long, fold int, estimated_pd double, defaulted int"


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_calibration_map_pools_neighbours_and_joins_them_by_lines(spark):
    known = [("m", i, 0, pd, y) for i, (pd, y) in enumerate([(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)])]
    new = [("m", 9, 1, pd, 0) for pd in (0.05, 0.15, 0.25, 0.9)] + [("other", 9, 1, 0.5, 0)]
    fitted = C.fit_calibration(C.score_rates(spark.createDataFrame(known, SCORES)))
    got = C.calibrated(spark.createDataFrame(new, SCORES), {("m", 1): fitted, ("other", 1): None}).collect()
    assert got[-1].calibrated_pd is None
    assert [r.calibrated_pd for r in got[:-1]] == pytest.approx([0.0, 0.25, 0.5, 1.0])


def _scores(models: dict[str, float], count: int, seed: int) -> list[tuple]:
    """Made-up scores: the larger a model's noise, the worse it is."""
    draw = np.random.default_rng(seed)
    risk = draw.random(count)
    labels = (draw.random(count) < risk).astype(int)
    return [
        (name, i, i % 5, float(np.clip(risk[i] + noise * draw.normal(), 0, 1).round(3)), int(labels[i])) for name, noise in models.items() for i in range(count)
    ]


def _auc(pds: np.ndarray, labels: np.ndarray) -> float:
    bad, good = pds[labels == 1], pds[labels == 0]
    return float(((bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2))


def test_metric_ranges_are_those_of_drawing_with_replacement(spark):
    rows = _scores({"a": 0.05, "b": 0.6}, 300, 1)
    frame = spark.createDataFrame(rows, SCORES)
    got = {(r.model_name, r.metric): r for r in C.metric_confidence(frame).collect()}
    assert len(got) == 2 * len(C.METRICS)
    draw = np.random.default_rng(5)
    picks = [draw.integers(0, 300, 300) for _ in range(2000)]
    table = {m: np.array([(r[3], r[4]) for r in rows if r[0] == m]) for m in "ab"}
    measures = {"roc_auc": lambda t: _auc(t[:, 0], t[:, 1]), "brier": lambda t: ((t[:, 0] - t[:, 1]) ** 2).mean(), "accuracy": lambda t: ((t[:, 0] > 0.5) == t[:, 1]).mean()}
    for metric, measure in measures.items():
        values = {m: np.array([measure(table[m][p]) for p in picks]) for m in "ab"}
        for m in "ab":
            low, high = np.percentile(values[m], [2.5, 97.5])
            row = got[m, metric]
            assert row.value == pytest.approx(measure(table[m]))
            assert abs(row.low - low) < 0.2 * (high - low) and abs(row.high - high) < 0.2 * (high - low)
        best = values["a"] <= values["b"] if metric == "brier" else values["a"] >= values["b"]
        assert abs(got["a", metric].best_share - best.mean()) < 0.1
    again = {(r.model_name, r.metric): r for r in C.metric_confidence(frame.orderBy(F.rand(3)).repartition(7)).collect()}
    assert all(again[k].low == pytest.approx(r.low) and again[k].best_share == r.best_share for k, r in got.items())


def test_metrics_without_a_value_are_null(spark):
    rows = [("only_good", i, 0, 0.1 * i, 0) for i in range(5)]
    got = {r.metric: r for r in C.metric_confidence(spark.createDataFrame(rows, SCORES)).collect()}
    assert got["roc_auc"].value is None and got["roc_auc"].low is None and got["roc_auc"].best_share is None
    assert got["recall"].value == 0 and got["brier"].best_share > 0.95


def _best_value(values: np.ndarray, labels: np.ndarray) -> float:
    """Highest information value over every valid choice of edges, straight from the definition."""
    ordered = np.sort(values)
    edges = {min(v for v in ordered if (ordered <= v).sum() * 20 >= k * len(ordered)) for k in range(1, 20)} - {ordered[-1]}
    best = 0.0
    for count in range(1, 5):
        for cuts in combinations(sorted(edges), count):
            band = np.searchsorted(cuts, values)
            n, d = np.bincount(band, minlength=count + 1), np.bincount(band, labels, count + 1)
            if ((d > 0) & (d < n)).all() and (all(np.diff(d / n) > 1e-12) or all(np.diff(d / n) < -1e-12)):
                g, b = (n - d) / (labels == 0).sum(), d / labels.sum()
                best = max(best, float(((g - b) * np.log(g / b)).sum()))
    return best


def test_risk_bands_have_the_highest_information_value(spark):
    draw = np.random.default_rng(4)
    rising = draw.integers(0, 40, 300)
    labels = (draw.random(300) < 0.1 + rising / 60).astype(int)
    columns = {"rising": rising, "noise": draw.integers(0, 9, 300), "constant": np.ones(300, int)}
    rows = [(*(float(c[i]) for c in columns.values()), int(labels[i])) for i in range(300)]
    got = RB.optimal_risk_bands(spark.createDataFrame(rows, "rising double, noise double, constant double, defaulted int"), list(columns)).toPandas()
    for name, values in columns.items():
        bands = got[got.feature == name].sort_values("band_order")
        assert bands.information_value.iloc[0] == pytest.approx(_best_value(values.astype(float), labels))
        assert bands.applicants.sum() == 300 and bands.defaults.sum() == labels.sum()
        assert bands.lower.iloc[1:].tolist() == bands.upper.iloc[:-1].tolist()
        assert bands.lower.isna().iloc[0] and bands.upper.isna().iloc[-1]
    assert len(got[got.feature == "constant"]) == 1


def test_expected_loss_rules(spark):
    rows = [(1, 1000.0, True), (2, -5.0, True), (3, float("nan"), False), (4, 400.0, False)]
    loans = spark.createDataFrame(rows, "application_id long, loan_amount_requested double, complete boolean")
    got = {r.application_id: r for r in expected_loss(loans, F.lit(0.1), F.col("complete"), 0.3).collect()}
    assert (got[1].pd_source, got[1].expected_loss) == ("MODEL", pytest.approx(45.0))
    assert got[2].exposure is None and got[2].expected_loss is None
    assert (got[4].pd_source, got[4].expected_loss) == ("BOOK_AVERAGE", pytest.approx(54.0))
    tiers = {r.risk_tier: r for r in loss_by_tier(expected_loss(loans, F.lit(0.1), F.col("complete"), 0.3)).collect()}
    assert (tiers["LOW"].loans, tiers["LOW"].exposure) == (2, 1000.0) and (tiers["MEDIUM"].loans, tiers["MEDIUM"].exposure) == (2, 400.0)
    assert tiers["HIGH"].loans == tiers["NONE"].loans == 0


def test_expected_loss_covers_every_running_loan(spark, medium_dir):
    got = UJ.run_expected_credit_loss(spark, medium_dir).toPandas()
    outcomes = Tables(spark, medium_dir).loan_outcomes.toPandas()
    assert sorted(got.application_id) == sorted(outcomes.application_id[outcomes.defaulted.isna()])
    assert set(got.estimated_pd[got.pd_source == "BOOK_AVERAGE"].round(12)) == {round(outcomes.defaulted.mean(), 12)}
    granted = UJ.granted_applications(spark, medium_dir)
    means = granted.agg(F.avg(TR.fit_scorer(granted, UJ.U.APPLICATION_BOOK).pd()).alias("pd"), F.avg("defaulted").alias("rate")).first()
    assert means.pd == pytest.approx(means.rate, rel=0.01)
