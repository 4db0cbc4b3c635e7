"""Identity and underwriting jobs agree with their SQL."""

from __future__ import annotations

import pytest

from loanlens.plans import identity_jobs as IJ
from loanlens.plans import underwriting_jobs as UJ
from tests.oracle import assert_matches_sql

CASES = [
    (IJ.run_pan_reconciliation, IJ.PAN_RECONCILIATION_SQL),
    (IJ.run_kyc_reconciliation, IJ.KYC_RECONCILIATION_SQL),
    (IJ.run_otp_attempt_audit, IJ.OTP_ATTEMPT_AUDIT_SQL),
    (IJ.run_mobile_verification, IJ.MOBILE_VERIFICATION_SQL),
    (IJ.run_name_reconciliation, IJ.NAME_RECONCILIATION_SQL),
    (IJ.run_identity_checks, IJ.IDENTITY_CHECKS_SQL),
    (UJ.run_bank_statement_summary, UJ.BANK_STATEMENT_SUMMARY_SQL),
    (UJ.run_income_verification, UJ.INCOME_VERIFICATION_SQL),
    (UJ.run_debt_analysis, UJ.DEBT_ANALYSIS_SQL),
    (UJ.run_latest_bureau_report, UJ.LATEST_BUREAU_REPORT_SQL),
    (UJ.run_credit_feature_table, UJ.CREDIT_FEATURE_TABLE_SQL),
    (UJ.run_application_upsert, UJ.APPLICATION_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir, rel=1e-9)
