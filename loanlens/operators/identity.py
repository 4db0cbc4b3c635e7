"""Identity reconciliation: tax id (PAN), KYC, mobile and OTP, names, and the
combined identity verdict, for whole portfolios.

Each source is first reduced to one row per key (latest KYC result, latest bank
month), then left-joined, so a repeated record never fans out the applications.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import norm_name, strip_ws
from loanlens.functions.topk import smallest_k

PAN_PATTERN = r"^[A-Z]{5}[0-9]{4}[A-Z]$"
MOBILE_PATTERN = r"^[6-9][0-9]{9}$"
MAX_FAILED_ATTEMPTS = 3
_TOKEN_SPLIT = r"[\t\n\x{0B}\f\r \x{A0}]+"


def distinct_applications(apps: DataFrame) -> DataFrame:
    """One row per application_id (whole-row copies collapse)."""
    return apps.dropDuplicates(["application_id"])


def registered_ids(registry: DataFrame) -> DataFrame:
    return registry.select(F.col("pan_number").alias("pan_clean"), F.col("name").alias("pan_name"), F.col("dob").alias("pan_dob"), F.lit(True).alias("_in_reg"))


def _pan_checks() -> dict[str, Column]:
    """Tax-id checks of a row with the declared details and those of the register."""
    valid = F.coalesce(F.col("pan_clean").rlike(PAN_PATTERN), F.lit(False))
    found = valid & F.col("_in_reg").isNotNull()
    name_ok = F.coalesce(norm_name("full_name") == norm_name("pan_name"), F.lit(False))
    dob_ok = F.coalesce(F.col("date_of_birth") == F.col("pan_dob"), F.lit(False))
    status = (
        F.when(~valid, "FAILED")
        .when(~found, "MANUAL_REVIEW")
        .when(name_ok & dob_ok, "VERIFIED")
        .otherwise("MANUAL_REVIEW")
    )
    reason = (
        F.when(~valid, "INVALID_FORMAT")
        .when(~found, "NOT_IN_REGISTRY")
        .when(~name_ok, "NAME_MISMATCH")
        .when(~dob_ok, "DOB_MISMATCH")
    )
    return {
        "status": status,
        "name_match": F.when(found, name_ok),
        "dob_match": F.when(found, dob_ok),
        "reason": reason,
        "pan_verified": status == "VERIFIED",
    }


def pan_reconciliation(apps: DataFrame, registry: DataFrame) -> DataFrame:
    a = distinct_applications(apps).select(
        "application_id", strip_ws("pan_number").alias("pan_clean"), "full_name", "date_of_birth"
    )
    checked = a.join(registered_ids(registry), "pan_clean", "left")
    return checked.select("application_id", "pan_clean", *[c.alias(name) for name, c in _pan_checks().items()])


def latest_kyc(kyc: DataFrame) -> DataFrame:
    """One KYC result per applicant: latest verified_at, ties to the larger reference_id."""
    row = F.struct("reference_id", "name", "dob", "address", "status", "address_verified")
    return kyc.groupBy("applicant_id").agg(F.max_by(row, F.struct("verified_at", "reference_id")).alias("_k")).select(
        "applicant_id",
        F.col("_k.reference_id").alias("reference_id"),
        F.col("_k.name").alias("kyc_name"),
        F.col("_k.dob").alias("kyc_dob"),
        F.col("_k.address").alias("kyc_address"),
        F.col("_k.status").alias("kyc_status"),
        F.col("_k.address_verified").alias("address_verified"),
    )


def kyc_reconciliation(apps: DataFrame, kyc: DataFrame) -> DataFrame:
    applicants = apps.select("applicant_id").distinct()
    j = applicants.join(latest_kyc(kyc), "applicant_id", "left")
    return j.select("*", F.when(F.col("reference_id").isNotNull(), F.col("kyc_status") == "VERIFIED").alias("kyc_verified"))


def attempt_facts(sessions: DataFrame, attempts: DataFrame) -> DataFrame:
    """What each attempt shows by itself, whatever came before it in its session."""
    s = sessions.select("session_id", "code_hash", "expires_at", F.lit(True).alias("_known"))
    known = F.col("_known").isNotNull()
    expired = F.col("ts") > F.col("expires_at")
    matches = F.col("submitted_hash") == F.col("code_hash")
    return attempts.join(s, "session_id", "left").select(
        "attempt_id",
        "session_id",
        "ts",
        known.alias("known"),
        expired.alias("expired"),
        matches.alias("matches"),
        (known & ~expired & ~matches).alias("wrong"),
    )


def first_failures(wrong: DataFrame, max_failed: int = MAX_FAILED_ATTEMPTS) -> DataFrame:
    """(session_id, ts, attempt_id, k): the first ``max_failed`` of each session's unexpired wrong attempts."""
    return smallest_k(
        wrong.select("session_id", "ts", "attempt_id"),
        ["session_id"],
        [F.col("ts"), F.col("attempt_id")],
        max_failed,
        salt_of=F.xxhash64("attempt_id"),
    )


def attempt_statuses(facts: DataFrame, failures: DataFrame, max_failed: int = MAX_FAILED_ATTEMPTS) -> DataFrame:
    """Status of each attempt from its facts and the first failures of its session."""
    marks = failures.groupBy("session_id").agg(
        *[F.max(F.when(F.col("k") == i, F.struct("ts", "attempt_id"))).alias(f"_f{i}") for i in range(1, max_failed + 1)]
    )
    me = F.struct("ts", "attempt_id")
    before = sum((F.when(F.col(f"_f{i}") < me, 1).otherwise(0) for i in range(1, max_failed + 1)), F.lit(0))
    out = facts.join(marks, "session_id", "left").withColumn("failures_before", before.cast("int"))
    status = (
        F.when(~F.col("known"), "UNKNOWN_SESSION")
        .when(F.col("expired"), "EXPIRED")
        .when(F.col("failures_before") >= max_failed, "MAX_ATTEMPTS")
        .when(F.col("matches"), "VERIFIED")
        .otherwise("FAILED")
    )
    return out.select("attempt_id", "session_id", "ts", status.alias("status"), "failures_before")


def otp_attempt_audit(sessions: DataFrame, attempts: DataFrame, max_failed: int = MAX_FAILED_ATTEMPTS) -> DataFrame:
    """Status of every distinct attempt, in (ts, attempt_id) order per session.

    Only an unexpired wrong code while fewer than ``max_failed`` failures exist
    counts as FAILED, so the FAILED attempts are exactly a session's first
    ``max_failed`` unexpired wrong attempts, and failures_before is the number of
    those that precede the attempt. Those first few are found with a salted
    smallest-k, never with a window over a session's whole history.
    """
    facts = attempt_facts(sessions, attempts.distinct())
    return attempt_statuses(facts, first_failures(facts.filter("wrong"), max_failed), max_failed)


def otp_verified_applicants(sessions: DataFrame, audit: DataFrame) -> DataFrame:
    """applicant_id -> whether any attempt of any of their sessions was VERIFIED."""
    return (
        audit.join(sessions.select("session_id", "applicant_id"), "session_id")
        .groupBy("applicant_id")
        .agg(F.bool_or(F.col("status") == "VERIFIED").alias("otp_verified"))
    )


def _is_mobile(column: str) -> Column:
    return F.coalesce(F.col(column).rlike(MOBILE_PATTERN), F.lit(False))


def mobile_verification(apps: DataFrame, sessions: DataFrame, attempts: DataFrame) -> DataFrame:
    a = distinct_applications(apps).select("application_id", "applicant_id", strip_ws("mobile_number").alias("mobile_clean"))
    otp = otp_verified_applicants(sessions, otp_attempt_audit(sessions, attempts))
    valid = _is_mobile("mobile_clean")
    verified = F.coalesce(F.col("otp_verified"), F.lit(False))
    return a.join(otp, "applicant_id", "left").select(
        "application_id", "mobile_clean", valid.alias("mobile_valid"), verified.alias("otp_verified"), (valid & verified).alias("mobile_verified")
    )


def names_consistent(declared: Column, source: Column) -> Column:
    """Declared and source names agree: after strip and lower-case, neither is
    empty and they are equal, one contains the other, or they share a token
    longer than one character. Symmetric; a null name counts as empty."""
    a, b = F.coalesce(norm_name(declared), F.lit("")), F.coalesce(norm_name(source), F.lit(""))
    shared = F.exists(F.array_intersect(F.split(a, _TOKEN_SPLIT), F.split(b, _TOKEN_SPLIT)), lambda t: F.length(t) > 1)
    return F.when((a == "") | (b == ""), F.lit(False)).otherwise((a == b) | a.contains(b) | b.contains(a) | shared)


def latest_bank_name(bank_months: DataFrame) -> DataFrame:
    """applicant_id -> account_name of the latest statement month (the smallest
    name when that month has several), by two grouped aggregates."""
    per_month = bank_months.groupBy("applicant_id", "month").agg(F.min("account_name").alias("_name"))
    return per_month.groupBy("applicant_id").agg(F.max_by("_name", "month").alias("bank_name"))


def identity_sources(apps: DataFrame, registry: DataFrame, kyc: DataFrame, bank_months: DataFrame) -> DataFrame:
    """Distinct applications with each source's name and date of birth attached."""
    a = distinct_applications(apps).select(
        "application_id", "applicant_id", "full_name", "date_of_birth", "mobile_number", strip_ws("pan_number").alias("pan_clean")
    )
    k = latest_kyc(kyc).select("applicant_id", "kyc_name", "kyc_dob", "kyc_status")
    rows = a.join(registered_ids(registry), "pan_clean", "left").join(k, "applicant_id", "left")
    return rows.join(latest_bank_name(bank_months), "applicant_id", "left")


def name_reconciliation(apps: DataFrame, registry: DataFrame, kyc: DataFrame, bank_months: DataFrame) -> DataFrame:
    src = identity_sources(apps, registry, kyc, bank_months)
    rows = F.array(
        *[F.struct(F.lit(n).alias("source"), F.col(c).alias("source_name")) for n, c in (("pan", "pan_name"), ("kyc", "kyc_name"), ("bank", "bank_name"))]
    )
    long = src.select("application_id", F.col("full_name").alias("declared_name"), F.inline(rows)).filter(F.col("source_name").isNotNull())
    return long.select(
        "application_id", "source", "declared_name", "source_name", names_consistent(F.col("declared_name"), F.col("source_name")).alias("consistent")
    )


def _blank(c: Column) -> Column:
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def identity_verdict(
    checks: DataFrame,
) -> DataFrame:
    """From one row per application with mobile_verified, pan_verified,
    kyc_verified, full_name, date_of_birth and the sources' names and dates:
    the ordered checks, the failed ones, and the verdict."""
    name_checks = [("NAME_PAN", "pan_name"), ("NAME_KYC", "kyc_name"), ("NAME_BANK", "bank_name")]
    dob_checks = [("DOB_PAN", "pan_dob"), ("DOB_KYC", "kyc_dob")]
    run, issue = [], []
    for name, flag in (("MOBILE", "mobile_verified"), ("PAN", "pan_verified"), ("KYC", "kyc_verified")):
        run.append(F.lit(name))
        issue.append(F.when(~F.coalesce(F.col(flag), F.lit(False)), F.lit(name)))
    for name, col in name_checks:
        performed = ~_blank(F.col(col))
        run.append(F.when(performed, F.lit(name)))
        issue.append(F.when(performed & ~names_consistent(F.col("full_name"), F.col(col)), F.lit(name)))
    for name, col in dob_checks:
        performed = ~_blank(F.col(col))
        same = F.coalesce(strip_ws("date_of_birth") == strip_ws(col), F.lit(False))
        run.append(F.when(performed, F.lit(name)))
        issue.append(F.when(performed & ~same, F.lit(name)))
    issues = F.array_compact(F.array(*issue))
    hard_fail = F.col("pan_verified").eqNullSafe(False) | F.col("kyc_verified").eqNullSafe(False)
    n = F.size("issues")
    status = F.when(hard_fail, "FAIL").when(n == 0, "PASS").when(n <= 2, "MANUAL_REVIEW").otherwise("FAIL")
    return (
        checks.select("application_id", F.array_compact(F.array(*run)).alias("checks_run"), issues.alias("issues"), "pan_verified", "kyc_verified")
        .select("application_id", status.alias("status"), "checks_run", "issues", n.cast("int").alias("n_issues"))
    )


def identity_checks(
    apps: DataFrame, registry: DataFrame, kyc: DataFrame, bank_months: DataFrame, sessions: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Every check on one row per application: each source is reduced and joined once."""
    otp = otp_verified_applicants(sessions, otp_attempt_audit(sessions, attempts))
    rows = identity_sources(apps, registry, kyc, bank_months).join(otp, "applicant_id", "left")
    checked = rows.withColumns({
        "pan_verified": _pan_checks()["pan_verified"],
        "kyc_verified": F.col("kyc_status") == "VERIFIED",
        "mobile_clean": strip_ws("mobile_number"),
    })
    return identity_verdict(checked.withColumn("mobile_verified", _is_mobile("mobile_clean") & F.coalesce("otp_verified", F.lit(False))))
