"""Published models, rankings, audits and profiles against plain computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from loanlens.operators import explain as X
from loanlens.operators import profiling as P
from loanlens.operators import quality as Q
from loanlens.operators.incremental import ProfileStore
from loanlens.operators.redundancy import feature_redundancy
from loanlens.operators.training import TreeNodes
from loanlens.operators.underwriting import FEATURE_COLUMNS
from loanlens.plans import book_profiles as BP
from loanlens.plans import modelling as MO
from loanlens.plans import underwriting_jobs as UJ
from loanlens.session import new_output_path
from tests.oracle import assert_matches_sql


def _auc(labels: np.ndarray, pds: np.ndarray) -> float:
    bad, good = pds[labels == 1], pds[labels == 0]
    return float((bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2)


def test_coefficients_rank_by_size(spark):
    table = X.coefficient_table(spark, ["a", "b", "c", "d"], [0.5, -2.0, 0.5, 0.0], intercept=9.0)
    got = [(r["rank"], r.feature, r.odds_ratio) for r in X.coefficient_ranking(table, 3).collect()]
    assert got == [(1, "b", pytest.approx(math.exp(-2))), (2, "a", pytest.approx(math.exp(0.5))), (3, "c", pytest.approx(math.exp(0.5)))]


def test_importance_is_gain_by_cover_and_adds_up_to_one(spark):
    tree = TreeNodes([1, -1, 3, -1, -1], [2, -1, 4, -1, -1], [0, -1, 2, -1, -1], [0.5] * 5, [10, 4, 6, 3, 3], [0.0] * 5, [0.3, 0, 0.5, 0, 0])
    assert X.total_gain([tree, tree], 3) == [pytest.approx(0.5), 0.0, pytest.approx(0.5)]
    got = [tuple(r) for r in X.importance_ranking(spark, ["a", "b", "c"], [1.0, 3.0, 0.0], X.total_gain([tree], 3), k=2).collect()]
    assert got == [(1, "b", 0.75, 0.0), (2, "a", 0.25, pytest.approx(0.5))]


def test_each_feature_matrix_gate_fails_on_its_own_fault(spark):
    design = "features array<double>, feature_names array<string>, defaulted int"
    faults = {
        "same_columns": ([1.0, 2.0], ["a", "c"], 0),
        "finite": ([1.0, float("inf")], ["a", "b"], 0),
        "labels_binary": ([1.0, 2.0], ["a", "b"], 2),
    }
    for gate, row in faults.items():
        rows = Q.feature_matrix_audit(spark.createDataFrame([([1.0, 2.0], ["a", "b"], 1), row], design)).collect()
        assert {r.gate for r in rows if not r.passed} == {gate}
    leaking = spark.createDataFrame([([1.0, 2.0], ["a", "record_id"], 1)], design)
    assert {r.gate for r in Q.feature_matrix_audit(leaking).collect() if not r.passed} == {"no_leak_features"}
    texts = spark.createDataFrame([([1, 2], ["a", "b"], 1)], "features array<int>, feature_names array<string>, defaulted int")
    assert {r.gate for r in Q.feature_matrix_audit(texts.withColumn("features", F.col("features").cast("array<int>"))).collect() if not r.passed} == {"all_numeric"}


GOOD_SCORE = (0.1, 90.0, "LOW", "APPROVE")


@pytest.mark.parametrize(
    ("row", "failed"),
    [
        (GOOD_SCORE, set()),
        ((1.1, -10.0, "HIGH", "REJECT"), {"pd_in_range", "score_in_range"}),
        ((0.1, 80.0, "LOW", "APPROVE"), {"score_formula"}),
        ((0.1, 90.0, "TINY", "APPROVE"), {"legal_tier", "tier_decision_agree"}),
        ((0.1, 90.0, "LOW", "REJECT"), {"tier_decision_agree"}),
        ((0.1, 90.0, "LOW", None), {"legal_decision", "tier_decision_agree", "no_nulls"}),
    ],
)
def test_each_scored_table_gate_fails_on_its_own_fault(spark, row, failed):
    scored = spark.createDataFrame([GOOD_SCORE, row], "estimated_pd double, risk_score double, risk_tier string, decision string")
    assert {r.gate for r in Q.scored_table_audit(scored, scored).collect() if not r.passed} == failed
    missing = {r.gate: r.violations for r in Q.scored_table_audit(scored.union(scored), scored).collect()}
    assert missing["row_count_preserved"] == 2


def test_scored_table_audit_matches_sql(spark, medium_dir):
    assert_matches_sql(MO.run_scored_table_audit(spark, medium_dir), MO.SCORED_TABLE_AUDIT_SQL, medium_dir)


def test_outliers_are_flagged_strictly_beyond_the_fences(spark):
    # Quartiles 2 and 4, so the fences are -1 and 7.
    values = [1.0, 2.0, 3.0, 4.0, 7.0, -1.0, 2.0, 4.0, 3.0, None, float("nan")]
    flagged = P.flag_iqr_outliers(spark.createDataFrame([(v,) for v in values], "x double"), ["x"])
    assert flagged.where("x_outlier").count() == 0 and flagged.count() == len(values)
    wider = spark.createDataFrame([(v,) for v in [1.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 4.0, 7.5, -1.5, 3.0]], "x double")
    assert sorted(r.x for r in P.flag_iqr_outliers(wider, ["x"]).where("x_outlier").collect()) == [-1.5, 7.5]


def test_underwriting_outcomes_follow_from_the_stages(spark, medium_dir):
    rows = UJ.run_underwrite_portfolio(spark, medium_dir).toPandas()
    identity = rows.identity_status
    missing = rows[FEATURE_COLUMNS].isna().any(axis=1)
    want = np.select([identity == "FAIL", identity == "MANUAL_REVIEW", missing], ["IDENTITY_FAIL", "IDENTITY_REVIEW", "MISSING_INPUT"], "SCORED")
    assert (rows.outcome == want).all() and set(want) == {"IDENTITY_FAIL", "IDENTITY_REVIEW", "MISSING_INPUT", "SCORED"}
    scored = rows.outcome == "SCORED"
    assert (rows.estimated_pd.notna() == scored).all()
    by_pd = np.select([rows.estimated_pd < 0.2, rows.estimated_pd < 0.45], ["APPROVE", "MANUAL REVIEW"], "REJECT")
    decision = np.where(scored, by_pd, np.where(rows.outcome == "IDENTITY_FAIL", "REJECT", "MANUAL REVIEW"))
    assert (rows.decision == decision).all()
    assert_matches_sql(UJ.run_credit_feature_table(spark, medium_dir).select("application_id"), "SELECT DISTINCT application_id FROM applications", medium_dir)
    assert rows.application_id.is_unique


def test_redundancy_equals_a_regression_on_the_other_columns(spark):
    draw = np.random.default_rng(3)
    a, b = draw.normal(size=(2, 400))
    columns = {"a": a, "b": b, "mixed": a + 0.5 * b + 0.3 * draw.normal(size=400), "constant": np.full(400, 2.0)}
    rows = [tuple(float(c[i]) for c in columns.values()) for i in range(400)] + [(None, 1.0, 1.0, 2.0)]
    got = {r.feature: r for r in feature_redundancy(spark.createDataFrame(rows, "a double, b double, mixed double, constant double"), list(columns)).collect()}
    for name in ("a", "b", "mixed"):
        others = np.column_stack([np.ones(400), *(columns[o] for o in ("a", "b", "mixed") if o != name)])
        left = columns[name] - others @ np.linalg.lstsq(others, columns[name], rcond=None)[0]
        inflation = columns[name].var() / left.var()
        assert got[name].variance_inflation == pytest.approx(inflation) and got[name].redundant == (inflation > 5)
    assert got["mixed"].closest_feature == "a" and got["constant"].r_squared is None
    twice = spark.createDataFrame([(float(v), 2.0 * float(v)) for v in a], "x double, y double")
    assert all(r.variance_inflation == float("inf") and r.redundant for r in feature_redundancy(twice, ["x", "y"]).collect())
    assert feature_redundancy(twice.limit(0), ["x", "y"]).where("r_squared is null").count() == 2


def test_profile_of_several_loads_is_that_of_all_rows(spark):
    draw = np.random.default_rng(8)
    values = [*draw.integers(0, 3000, 6000).astype(float).tolist(), None, float("nan")]
    rows = spark.createDataFrame([(i % 7, v, None) for i, v in enumerate(values)], "d int, x double, empty double")
    day = F.date_add(F.lit("2024-01-01").cast("date"), F.col("d"))
    store = ProfileStore(spark, new_output_path(spark, "profile-test"))
    for load in ("early", "late", "late"):
        store.add(load, rows.where((F.col("d") < 3) if load == "early" else (F.col("d") >= 3)), day, ["x", "empty"])
    got = {r.column_name: r for r in store.profile().collect()}
    known = np.array(values[:-2])
    x = got["x"]
    assert (x.n_rows, x.n_missing, x.min, x.max) == (6002, 2, known.min(), known.max())
    assert x.mean == pytest.approx(known.mean()) and x.std == pytest.approx(known.std(ddof=1))
    assert x.approx_distinct == pytest.approx(len(set(known)), rel=0.05)
    assert abs((known <= x.median).mean() - 0.5) < 0.03 and abs((known <= x.p95).mean() - 0.95) < 0.03
    assert (got["empty"].n_missing, got["empty"].approx_distinct, got["empty"].median) == (6002, 0, None)


def test_approximate_quantiles_stand_at_their_share(spark, medium_dir):
    got = BP.run_approx_statement_quantiles(spark, medium_dir).toPandas()
    months = spark.read.parquet(f"{medium_dir}/bank_months.parquet").toPandas()
    column = got.columns[0]
    for name, rows in got.groupby(column):
        known = months[name].dropna().to_numpy()
        for p, value in zip(rows.p, rows.value, strict=True):
            assert (known < value).mean() - 0.01 <= p <= (known <= value).mean() + 0.01
