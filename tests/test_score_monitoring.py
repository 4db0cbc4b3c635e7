"""Monitoring jobs agree with their SQL, and their measures with small worked cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from loanlens.operators import monitoring as M
from loanlens.plans import score_monitoring as SM
from tests.oracle import assert_matches_sql

CASES = [
    (SM.run_score_drift_report, SM.SCORE_DRIFT_REPORT_SQL),
    (SM.run_tier_migration, SM.TIER_MIGRATION_SQL),
    (SM.run_fairness_audit, SM.FAIRNESS_AUDIT_SQL),
    (SM.run_score_histogram_by_class, SM.SCORE_HISTOGRAM_BY_CLASS_SQL),
]
SCHEMA = "score_id long, model_name string, model_version string, record_id long, scored_at timestamp, estimated_pd double"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def _at(month: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, tzinfo=dt.timezone.utc)


def test_drift_is_zero_in_the_first_valid_month_and_counts_edges_upwards(spark):
    pds = [(1, float("nan")), (2, 0.3), (2, 0.25), (3, 0.3), (3, 0.3), (4, None)]
    rows = [(i, "m", "1", i, _at(month), pd) for i, (month, pd) in enumerate(pds)]
    got = {r.month.month: r for r in M.score_drift(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].psi is None and got[4].psi is None and got[1].n_invalid == 1
    assert got[2].psi == 0
    moved = (1 - 0.5) * math.log(1 / 0.5) + (0.0001 - 0.5) * math.log(0.0001 / 0.5)
    assert got[3].psi == pytest.approx(moved)


def test_migration_matrix_lists_every_pair_and_adds_up(spark):
    rows = [(1, "m", "1", 7, _at(1), 0.1), (2, "m", "2", 7, _at(1), 0.5), (3, "m", "1", 8, _at(2), 0.3),
            (4, "m", "1", 8, _at(1), 0.3), (5, "m", "1", 9, _at(1), 0.3)]
    moves = M.tier_moves(M.all_scores(spark.createDataFrame(rows + rows[:1], SCHEMA)))
    assert {r.record_id: r.movement for r in moves.collect()} == {7: "WORSENED", 8: "UNCHANGED"}
    cells = {(r.first_tier, r.latest_tier): r.records for r in M.migration_matrix(moves).collect()}
    assert len(cells) == 9 and sum(cells.values()) == 2 and cells["LOW", "HIGH"] == 1
