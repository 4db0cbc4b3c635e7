"""Identity jobs: tax id, KYC, mobile and OTP, names, and the combined verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import identity as I
from loanlens.operators.linkage import linked_applicants
from loanlens.plans.sql_text import DISTINCT_APPS, LATEST_BANK_NAME, LATEST_KYC, OTP_AUDIT, consistent, norm, strip
from loanlens.sources.tables import Tables


def run_pan_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.pan_reconciliation(t.applications, t.pan_registry)


_PAN_CTE = f"""{DISTINCT_APPS},
pj AS (
  SELECT apps.application_id, {strip('apps.pan_number')} AS pan_clean, apps.full_name, apps.date_of_birth,
         r.name AS reg_name, r.dob AS reg_dob, r.pan_number IS NOT NULL AS in_reg
  FROM apps LEFT JOIN pan_registry r ON r.pan_number = {strip('apps.pan_number')}),
pk AS (
  SELECT *, coalesce(regexp_matches(pan_clean, '^[A-Z]{{5}}[0-9]{{4}}[A-Z]$'), false) AS valid,
         coalesce({norm('full_name')} = {norm('reg_name')}, false) AS nm, coalesce(date_of_birth = reg_dob, false) AS dm
  FROM pj),
pan AS (
  SELECT application_id, pan_clean,
         CASE WHEN NOT valid THEN 'FAILED' WHEN NOT in_reg THEN 'MANUAL_REVIEW' WHEN nm AND dm THEN 'VERIFIED' ELSE 'MANUAL_REVIEW' END AS status,
         CASE WHEN valid AND in_reg THEN nm END AS name_match, CASE WHEN valid AND in_reg THEN dm END AS dob_match,
         CASE WHEN NOT valid THEN 'INVALID_FORMAT' WHEN NOT in_reg THEN 'NOT_IN_REGISTRY' WHEN NOT nm THEN 'NAME_MISMATCH'
              WHEN NOT dm THEN 'DOB_MISMATCH' END AS reason
  FROM pk)"""

PAN_RECONCILIATION_SQL = f"""
WITH {_PAN_CTE}
SELECT *, status = 'VERIFIED' AS pan_verified FROM pan
"""


def run_kyc_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.kyc_reconciliation(t.applications, t.kyc_results)


KYC_RECONCILIATION_SQL = f"""
WITH {LATEST_KYC}
SELECT a.applicant_id, kyc.reference_id, kyc.kyc_name, kyc.kyc_dob, kyc.kyc_address, kyc.kyc_status, kyc.address_verified,
       CASE WHEN kyc.reference_id IS NOT NULL THEN kyc.kyc_status = 'VERIFIED' END AS kyc_verified
FROM (SELECT DISTINCT applicant_id FROM applications) a LEFT JOIN kyc USING (applicant_id)
"""


def run_otp_attempt_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.otp_attempt_audit(t.otp_sessions, t.otp_attempts)


OTP_ATTEMPT_AUDIT_SQL = f"""
WITH {OTP_AUDIT}
SELECT * FROM audit
"""


def run_mobile_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.mobile_verification(t.applications, t.otp_sessions, t.otp_attempts)


_MOBILE_CTE = f"""{OTP_AUDIT},
otp AS (
  SELECT s.applicant_id, bool_or(audit.status = 'VERIFIED') AS otp_verified
  FROM audit JOIN otp_sessions s ON s.session_id = audit.session_id GROUP BY 1),
mob AS (
  SELECT apps.application_id, {strip('apps.mobile_number')} AS mobile_clean,
         coalesce(regexp_matches({strip('apps.mobile_number')}, '^[6-9][0-9]{{9}}$'), false) AS mobile_valid,
         coalesce(otp.otp_verified, false) AS otp_verified
  FROM apps LEFT JOIN otp ON otp.applicant_id = apps.applicant_id)"""

MOBILE_VERIFICATION_SQL = f"""
WITH {DISTINCT_APPS}, {_MOBILE_CTE}
SELECT *, mobile_valid AND otp_verified AS mobile_verified FROM mob
"""


def run_name_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.name_reconciliation(t.applications, t.pan_registry, t.kyc_results, t.bank_months)


_SOURCES_CTE = f"""{LATEST_KYC}, {LATEST_BANK_NAME},
src AS (
  SELECT apps.application_id, apps.applicant_id, apps.full_name, apps.date_of_birth,
         r.name AS pan_name, r.dob AS pan_dob, kyc.kyc_name, kyc.kyc_dob, bank.bank_name
  FROM apps
  LEFT JOIN pan_registry r ON r.pan_number = {strip('apps.pan_number')}
  LEFT JOIN kyc ON kyc.applicant_id = apps.applicant_id
  LEFT JOIN bank ON bank.applicant_id = apps.applicant_id)"""

NAME_RECONCILIATION_SQL = f"""
WITH {DISTINCT_APPS}, {_SOURCES_CTE},
l AS (
  SELECT application_id, 'pan' AS source, full_name AS declared_name, pan_name AS source_name FROM src WHERE pan_name IS NOT NULL
  UNION ALL SELECT application_id, 'kyc', full_name, kyc_name FROM src WHERE kyc_name IS NOT NULL
  UNION ALL SELECT application_id, 'bank', full_name, bank_name FROM src WHERE bank_name IS NOT NULL)
SELECT *, {consistent('declared_name', 'source_name')} AS consistent FROM l
"""


def run_identity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.identity_checks(t.applications, t.pan_registry, t.kyc_results, t.bank_months, t.otp_sessions, t.otp_attempts)


def _performed(col: str) -> str:
    return f"coalesce({strip(col)} <> '', false)"


def _dob_same(col: str) -> str:
    return f"coalesce({strip('date_of_birth')} = {strip(col)}, false)"


IDENTITY_CHECKS_SQL = f"""
WITH {_PAN_CTE}, {_MOBILE_CTE}, {_SOURCES_CTE},
flags AS (
  SELECT src.*, pan.status = 'VERIFIED' AS pan_verified, mob.mobile_valid AND mob.otp_verified AS mobile_verified,
         CASE WHEN kyc.reference_id IS NOT NULL THEN kyc.kyc_status = 'VERIFIED' END AS kyc_verified
  FROM src JOIN pan USING (application_id) JOIN mob USING (application_id)
  LEFT JOIN kyc ON kyc.applicant_id = src.applicant_id),
c AS (
  SELECT application_id, pan_verified, kyc_verified,
    list_filter([
      'MOBILE', 'PAN', 'KYC',
      CASE WHEN {_performed('pan_name')} THEN 'NAME_PAN' END,
      CASE WHEN {_performed('kyc_name')} THEN 'NAME_KYC' END,
      CASE WHEN {_performed('bank_name')} THEN 'NAME_BANK' END,
      CASE WHEN {_performed('pan_dob')} THEN 'DOB_PAN' END,
      CASE WHEN {_performed('kyc_dob')} THEN 'DOB_KYC' END], lambda x: x IS NOT NULL) AS checks_run,
    list_filter([
      CASE WHEN NOT coalesce(mobile_verified, false) THEN 'MOBILE' END,
      CASE WHEN NOT coalesce(pan_verified, false) THEN 'PAN' END,
      CASE WHEN NOT coalesce(kyc_verified, false) THEN 'KYC' END,
      CASE WHEN {_performed('pan_name')} AND NOT {consistent('full_name', 'pan_name')} THEN 'NAME_PAN' END,
      CASE WHEN {_performed('kyc_name')} AND NOT {consistent('full_name', 'kyc_name')} THEN 'NAME_KYC' END,
      CASE WHEN {_performed('bank_name')} AND NOT {consistent('full_name', 'bank_name')} THEN 'NAME_BANK' END,
      CASE WHEN {_performed('pan_dob')} AND NOT {_dob_same('pan_dob')} THEN 'DOB_PAN' END,
      CASE WHEN {_performed('kyc_dob')} AND NOT {_dob_same('kyc_dob')} THEN 'DOB_KYC' END], lambda x: x IS NOT NULL) AS issues
  FROM flags)
SELECT application_id,
       CASE WHEN pan_verified IS NOT DISTINCT FROM false OR kyc_verified IS NOT DISTINCT FROM false THEN 'FAIL'
            WHEN len(issues) = 0 THEN 'PASS' WHEN len(issues) <= 2 THEN 'MANUAL_REVIEW' ELSE 'FAIL' END AS status,
       checks_run, issues, len(issues)::INTEGER AS n_issues
FROM c
"""


def run_linked_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant ids that share identity details with others, in groups, for fraud review."""
    return linked_applicants(Tables(spark, tables_dir).applications)
