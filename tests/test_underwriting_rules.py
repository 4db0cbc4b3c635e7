"""Underwriting and identity rules on hand-built rows; the statement series is a known worked example."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.operators import identity as I
from loanlens.operators import underwriting as U

BANK_SCHEMA = "applicant_id string, month date, credits double, debits double, balance double, bounces int, account_name string, source_file string"


def _months(n):
    return [dt.date(2024, m + 1, 1) for m in range(n)]


def test_statement_summary_example(spark):
    credits = [78000, 79000, 78500, 80000, 79500, 78000]
    debits = [50000, 52000, 48000, 55000, 51000, 49000]
    balances = [30000, 28000, 32000, 25000, 31000, 29000]
    rows = [("A1", m, float(c), float(d), float(b), 1, "X", "f") for m, c, d, b in zip(_months(6), credits, debits, balances)]
    rows.append(rows[0])  # a statement loaded twice counts once
    s = U.bank_statement_summary(spark.createDataFrame(rows, BANK_SCHEMA)).first()
    assert s.analysis_period_months == 6
    assert (s.avg_monthly_credits, s.avg_monthly_debits, s.avg_monthly_cashflow) == (78833.33, 50833.33, 28000.0)
    assert (s.income_stability_score, s.expense_to_income_ratio) == (0.9896, 0.6448)
    assert (s.avg_monthly_balance, s.min_monthly_balance, s.negative_balance_frequency, s.bounce_count) == (29166.67, 25000.0, 0, 6)


def test_statement_summary_edge_cases(spark):
    rows = [
        ("ONE", dt.date(2024, 1, 1), 5000.0, 100.0, 10.0, 0, "a", "f"),
        ("ZERO", dt.date(2024, 1, 1), 0.0, 100.0, -5.0, 0, "a", "f"),
        ("ZERO", dt.date(2024, 2, 1), 0.0, 50.0, 5.0, 0, "a", "f"),
        ("UNEVEN", dt.date(2024, 1, 1), 100.0, None, None, 0, "a", "f"),
        ("UNEVEN", dt.date(2024, 2, 1), 200.0, 10.0, None, 0, "a", "f"),
        ("TIE", dt.date(2024, 1, 1), 0.01, None, None, 0, "a", "f"),
        ("TIE", dt.date(2024, 2, 1), 0.02, None, None, 0, "a", "f"),
    ]
    got = {r.applicant_id: r for r in U.bank_statement_summary(spark.createDataFrame(rows, BANK_SCHEMA)).collect()}
    assert got["ONE"].income_stability_score == 1.0
    assert got["ZERO"].income_stability_score == 1.0 and got["ZERO"].expense_to_income_ratio is None
    assert got["ZERO"].negative_balance_frequency == 1
    assert got["UNEVEN"].avg_monthly_cashflow is None and got["UNEVEN"].avg_monthly_balance is None
    assert got["UNEVEN"].analysis_period_months == 2
    # The exact mean 0.015 rounds half to even.
    assert got["TIE"].avg_monthly_credits == 0.02


def _apps(spark, rows):
    cols = "application_id long, applicant_id string, monthly_income_declared double, loan_amount_requested double, loan_tenure_months int"
    return spark.createDataFrame(rows, cols)


def test_income_grades(spark):
    declared = 80000.0
    detected = {"A": 78500.0, "B": 72000.0, "C": 56000.0, "D": 40000.0}
    apps = _apps(spark, [(i, k, declared, 1.0, 1) for i, k in enumerate("ABCDE")] + [(9, "A", 0.0, 1.0, 1)])
    summary = spark.createDataFrame([(k, v) for k, v in detected.items()], "applicant_id string, avg_monthly_credits double")
    got = {r.application_id: (r.diff_pct, r.status) for r in U.income_verification(apps, summary).collect()}
    assert got[0] == (1.88, "PASS") and got[1] == (10.0, "PASS") and got[2] == (30.0, "MANUAL_REVIEW") and got[3] == (50.0, "FAIL")
    assert got[4] == (None, "MANUAL_REVIEW") and got[9] == (None, "ERROR")


def test_debt_example_and_errors(spark):
    apps = _apps(spark, [(1, "A", 80000.0, 500000.0, 48), (2, "B", 80000.0, 500000.0, 0), (3, "C", None, 1.0, 12)])
    obl = spark.createDataFrame(
        [(1, "A", 20000.0), (2, "A", 8000.0), (3, "A", 7000.0), (3, "A", 7000.0), (4, "A", None)],
        "obligation_id long, applicant_id string, emi double",
    )
    got = {r.application_id: r for r in U.debt_analysis(apps, obl).collect()}
    a = got[1]
    assert (a.existing_emi_total, a.obligation_count, a.dti, a.lti) == (35000.0, 3, 0.4375, 0.5208)
    assert (a.new_emi, a.projected_dti, a.band, a.error) == (13663.24, 0.6083, "VERY_HIGH_DEBT", None)
    assert got[2].error == "INVALID_INPUT" and got[2].dti is None
    assert got[3].error == "INVALID_INPUT" and got[3].existing_emi_total == 0.0


def test_instalment_rates(spark):
    df = spark.range(1).select(
        U.instalment(F.lit(500000.0), F.lit(48), 12.0).alias("at12"), U.instalment(F.lit(500000.0), F.lit(48), 14.0).alias("at14")
    ).first()
    assert (df.at12, df.at14) == (13166.92, 13663.24)
    zero = U.debt_measures(F.lit(80000.0), F.lit(1000.0), F.lit(12), F.lit(0.0), 0.0)
    assert spark.range(1).select(zero["error"]).first()[0] == "INVALID_INPUT"


@pytest.mark.parametrize(
    "dob,on,age",
    [("2000-02-29", "2023-02-28", 22), ("2000-02-29", "2023-03-01", 23), ("2000-13-01", "2023-03-01", None),
     (" 1995-6-5 ", "2023-06-05", 28), ("15/06/1995", "2023-06-05", None), ("", "2023-01-01", 41), (None, "2023-01-01", 41)],
)
def test_application_age(spark, dob, on, age):
    df = spark.createDataFrame([(dob, dt.datetime.fromisoformat(on + "T12:00:00"), 41)], "d string, ts timestamp, age int")
    assert df.select(U.application_age(F.col("d"), F.col("ts"), F.col("age"))).first()[0] == age


def test_latest_application_any_order(spark):
    rows = [
        ("P", 1, dt.datetime(2024, 1, 1), "old"),
        ("P", 3, dt.datetime(2024, 2, 1), "tie-small"),
        ("P", 4, dt.datetime(2024, 2, 1), "tie-large"),
        ("P", 4, dt.datetime(2024, 2, 1), "tie-large"),
        ("Q", 2, dt.datetime(2023, 5, 1), "only"),
    ]
    cols = [c for c in U.APPLICATION_COLUMNS]
    base = spark.createDataFrame(rows, "applicant_id string, application_id long, submitted_at timestamp, full_name string")
    for c in cols:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("string" if c in ("date_of_birth", "pan_number", "mobile_number", "employment_type") else "double"))
    got = {r.applicant_id: r.full_name for r in U.latest_application(base.select(*cols)).collect()}
    assert got == {"P": "tie-large", "Q": "only"}


def test_pan_and_mobile_formats(spark):
    apps = spark.createDataFrame(
        [(1, "A", "ABCDE1234F", "9876543210"), (2, "B", "ABCDE12345", "1234567890"), (3, "C", "abcde1234f", "98765"),
         (4, "D", "DEMO01234X", "+919876543210"), (5, "E", "  ABCDE1234F\t", " 9876543210 "), (6, "F", None, None)],
        "application_id long, applicant_id string, pan_number string, mobile_number string",
    ).withColumn("full_name", F.lit("Asha Rao")).withColumn("date_of_birth", F.lit("1990-01-01"))
    reg = spark.createDataFrame([("ABCDE1234F", "ASHA RAO", "1990-01-01")], "pan_number string, name string, dob string")
    pan = {r.application_id: r for r in I.pan_reconciliation(apps, reg).collect()}
    assert pan[1].status == "VERIFIED" and pan[5].status == "VERIFIED" and pan[5].pan_clean == "ABCDE1234F"
    assert all(pan[i].status == "FAILED" and pan[i].reason == "INVALID_FORMAT" and pan[i].name_match is None for i in (2, 3, 4, 6))
    valid = apps.select("application_id", F.coalesce(I.strip_ws("mobile_number").rlike(I.MOBILE_PATTERN), F.lit(False)).alias("ok"))
    got = {r.application_id: r.ok for r in valid.collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: True, 6: False}


@pytest.mark.parametrize(
    "other,expected", [("A. Rao", True), ("ASHA K RAO", True), ("Asha Nair", True), ("Vik Das", False), ("", False), (None, False)]
)
def test_name_consistency(spark, other, expected):
    df = spark.createDataFrame([("Asha Rao", other)], "a string, b string")
    r = df.select(I.names_consistent(F.col("a"), F.col("b")).alias("ab"), I.names_consistent(F.col("b"), F.col("a")).alias("ba")).first()
    assert r.ab == expected and r.ba == expected


def _verdict(spark, mobile, pan, kyc, **names):
    base = {"full_name": "Asha Rao", "date_of_birth": "1990-01-01", "pan_name": None, "kyc_name": None, "bank_name": None, "pan_dob": None, "kyc_dob": None}
    base.update(names)
    row = (1, mobile, pan, kyc, *base.values())
    cols = "application_id long, mobile_verified boolean, pan_verified boolean, kyc_verified boolean, " + ", ".join(f"{k} string" for k in base)
    return I.identity_verdict(spark.createDataFrame([row], cols)).first()


def test_identity_verdicts(spark):
    assert _verdict(spark, True, True, True, pan_name="ASHA RAO", pan_dob="1990-01-01").status == "PASS"
    r = _verdict(spark, None, True, True)
    assert (r.status, r.issues) == ("MANUAL_REVIEW", ["MOBILE"])
    assert _verdict(spark, None, None, None).status == "FAIL"
    assert _verdict(spark, True, False, True).status == "FAIL"
    r = _verdict(spark, True, True, True, kyc_name="Vik Das", kyc_dob=" 1990-01-02 ", bank_name="   ")
    assert r.checks_run == ["MOBILE", "PAN", "KYC", "NAME_KYC", "DOB_KYC"] and r.issues == ["NAME_KYC", "DOB_KYC"]


def _otp(spark, attempts, expires_after_s=300):
    start = dt.datetime(2024, 1, 1, 10, 0, 0)
    sessions = spark.createDataFrame(
        [("S", "P", "right", start, start + dt.timedelta(seconds=expires_after_s))],
        "session_id string, applicant_id string, code_hash string, generated_at timestamp, expires_at timestamp",
    )
    rows = [(i + 1, "S", h, start + dt.timedelta(seconds=s)) for i, (h, s) in enumerate(attempts)]
    att = spark.createDataFrame(rows, "attempt_id long, session_id string, submitted_hash string, ts timestamp")
    return [r.status for r in I.otp_attempt_audit(sessions, att).orderBy("ts", "attempt_id").collect()]


def test_otp_examples(spark):
    assert _otp(spark, [("x", 10), ("x", 20), ("right", 30)])[-1] == "VERIFIED"
    assert _otp(spark, [("x", 10), ("x", 20), ("x", 30), ("right", 40)]) == ["FAILED"] * 3 + ["MAX_ATTEMPTS"]
    assert _otp(spark, [("right", 300)]) == ["VERIFIED"]
    assert _otp(spark, [("right", 301)]) == ["EXPIRED"]
    assert _otp(spark, [("right", 10), ("x", 20), ("right", 30)]) == ["VERIFIED", "FAILED", "VERIFIED"]


def _replay(attempts, sessions):
    """Sequential state machine per session: the rules applied one attempt at a time."""
    out = {}
    by_session = {}
    for a in attempts:
        by_session.setdefault(a.session_id, []).append(a)
    for sid, items in by_session.items():
        s = sessions.get(sid)
        failures = 0
        for a in sorted(items, key=lambda r: (r.ts, r.attempt_id)):
            if s is None:
                status, before = "UNKNOWN_SESSION", 0
            else:
                before = failures
                if a.ts > s.expires_at:
                    status = "EXPIRED"
                elif failures >= 3:
                    status = "MAX_ATTEMPTS"
                elif a.submitted_hash == s.code_hash:
                    status = "VERIFIED"
                else:
                    status = "FAILED"
                    failures += 1
            out[a.attempt_id] = (status, before)
    return out


def test_otp_audit_equals_sequential_replay(spark, odd_dir):
    from loanlens.sources.tables import Tables

    t = Tables(spark, odd_dir)
    attempts = t.otp_attempts.distinct().collect()
    sessions = {r.session_id: r for r in t.otp_sessions.collect()}
    want = _replay(attempts, sessions)
    got = {r.attempt_id: (r.status, r.failures_before) for r in I.otp_attempt_audit(t.otp_sessions, t.otp_attempts).collect()}
    assert got == want


def test_current_applications_merge_across_jobs(spark, odd_dir, tmp_path):
    from loanlens.operators import underwriting as U
    from loanlens.sources.tables import Tables

    apps = Tables(spark, odd_dir).applications
    first, second = apps.filter("application_id % 3 = 0"), apps.filter("application_id % 3 != 0")
    U.CurrentApplications(spark, str(tmp_path), rows_per_part=150).merge(first)
    # A later job follows the number of parts on file, whatever its own setting.
    later = U.CurrentApplications(spark, str(tmp_path))
    assert later._manifest()[1] == -(-first.count() // 150)
    later.merge(second)
    want = sorted(map(str, U.latest_application(apps.select(*U.APPLICATION_COLUMNS)).collect()))
    assert sorted(map(str, later.read().collect())) == want
    before = later._manifest()[2]
    one = first.limit(1)
    U.CurrentApplications(spark, str(tmp_path)).merge(one)
    assert sorted(map(str, later.read().collect())) == want
    assert sum(before[p] != folder for p, folder in later._manifest()[2].items()) == 1


def test_age_follows_the_utc_date(spark):
    from loanlens.operators import underwriting as U

    rows = spark.sql("SELECT '2000-06-15' AS dob, timestamp_micros(1655251199999999) AS ts, 0 AS age")  # 2022-06-14 23:59:59 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Kolkata", "America/Lima"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert rows.select(U.application_age(F.col("dob"), F.col("ts"), F.col("age"))).first()[0] == 21
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
