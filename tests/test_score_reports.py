"""Decision and evaluation jobs over the score log agree with their SQL."""

from __future__ import annotations

import pytest

from loanlens.plans import decision_reports as DR
from loanlens.plans import model_evaluation as ME
from tests.oracle import assert_matches_sql

CASES = [
    (DR.run_apply_risk_policy, DR.APPLY_RISK_POLICY_SQL),
    (DR.run_decision_distribution, DR.DECISION_DISTRIBUTION_SQL),
    (DR.run_decision_audit, DR.DECISION_AUDIT_SQL),
    (DR.run_portfolio_segmentation, DR.PORTFOLIO_SEGMENTATION_SQL),
    (DR.run_policy_variant_comparison, DR.POLICY_VARIANT_COMPARISON_SQL),
    (DR.run_exemplar_applicants, DR.EXEMPLAR_APPLICANTS_SQL),
    (ME.run_confusion_matrix, ME.CONFUSION_MATRIX_SQL),
    (ME.run_classification_metrics, ME.CLASSIFICATION_METRICS_SQL),
    (ME.run_classification_report, ME.CLASSIFICATION_REPORT_SQL),
    (ME.run_roc_curve, ME.ROC_CURVE_SQL),
    (ME.run_roc_auc, ME.ROC_AUC_SQL),
    (ME.run_precision_recall_curve, ME.PRECISION_RECALL_CURVE_SQL),
    (ME.run_average_precision, ME.AVERAGE_PRECISION_SQL),
    (ME.run_calibration_report, ME.CALIBRATION_REPORT_SQL),
    (ME.run_threshold_sweep, ME.THRESHOLD_SWEEP_SQL),
    (ME.run_model_leaderboard, ME.MODEL_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)
