"""Small builders for the DuckDB text of the report SQL."""

WS_CLASS = r"[\t\n\x{0B}\f\r \x{A0}]"


def strip(expr: str) -> str:
    """Leading and trailing white space removed (same class as the Spark jobs)."""
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def norm(expr: str) -> str:
    return f"lower({strip(expr)})"


def _split(e: str) -> str:
    return f"string_split_regex({e}, '{WS_CLASS}+')"


def consistent(a: str, b: str) -> str:
    """Name-consistency verdict of two name expressions."""
    x, y = f"coalesce({norm(a)}, '')", f"coalesce({norm(b)}, '')"
    return (
        f"(CASE WHEN {x} = '' OR {y} = '' THEN false "
        f"WHEN {x} = {y} OR contains({x}, {y}) OR contains({y}, {x}) THEN true "
        f"ELSE len(list_filter(list_intersect({_split(x)}, {_split(y)}), lambda t: length(t) > 1)) > 0 END)"
    )


DISTINCT_APPS = "apps AS (SELECT DISTINCT ON (application_id) * FROM applications)"

LATEST_KYC = """kyc AS (
  SELECT applicant_id, reference_id, name AS kyc_name, dob AS kyc_dob, address AS kyc_address, status AS kyc_status, address_verified
  FROM (SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY verified_at DESC, reference_id DESC) AS rn FROM kyc_results)
  WHERE rn = 1)"""

LATEST_BANK_NAME = """bank AS (
  SELECT applicant_id, arg_max_null(nm, month) AS bank_name
  FROM (SELECT applicant_id, month, min(account_name) AS nm FROM bank_months GROUP BY 1, 2) GROUP BY 1)"""

OTP_AUDIT = """att AS (SELECT DISTINCT ON (attempt_id) * FROM otp_attempts),
oj AS (
  SELECT att.*, s.code_hash, s.expires_at, s.code_hash IS NOT NULL AS known
  FROM att LEFT JOIN otp_sessions s ON s.session_id = att.session_id),
ow AS (SELECT *, known AND ts <= expires_at AND submitted_hash <> code_hash AS w FROM oj),
ofb AS (
  SELECT *, least(3, coalesce(sum(CASE WHEN w THEN 1 ELSE 0 END) OVER (
      PARTITION BY session_id ORDER BY ts, attempt_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::INTEGER AS failures_before
  FROM ow),
audit AS (
  SELECT attempt_id, session_id, ts,
         CASE WHEN NOT known THEN 'UNKNOWN_SESSION' WHEN ts > expires_at THEN 'EXPIRED'
              WHEN failures_before >= 3 THEN 'MAX_ATTEMPTS' WHEN submitted_hash = code_hash THEN 'VERIFIED'
              ELSE 'FAILED' END AS status,
         failures_before
  FROM ofb)"""
