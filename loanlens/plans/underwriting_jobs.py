"""Underwriting jobs: statements, income, debt, bureau, features, current applications."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import count_if, utc_date
from loanlens.operators import underwriting as U
from loanlens.operators.decisions import SERVED_POLICY, apply_risk_policy
from loanlens.operators.evaluation import roc_auc
from loanlens.operators.identity import identity_checks
from loanlens.operators.lending_value import expected_loss, loss_by_tier
from loanlens.operators.training import fit_scorer
from loanlens.plans.sql_text import DISTINCT_APPS, strip
from loanlens.session import new_output_path, stored
from loanlens.sources.tables import Tables


def run_bank_statement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.bank_statement_summary(Tables(spark, tables_dir).bank_months)


def _cents(num: str, den: str) -> str:
    """num / den (integers, den > 0) rounded half-even, as in the Spark jobs."""
    r = f"((({num}) % ({den}) + ({den})) % ({den}))"
    q = f"((({num}) - {r}) // ({den}))"
    return f"({q} + CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 <> 0) THEN 1 ELSE 0 END)"


def _money_mean(sum_u: str, n: str) -> str:
    return f"({_cents(sum_u, f'{n} * 10000')}::DOUBLE / 100.0)"


def _u(c: str) -> str:
    return f"round({c} * 1000000)::HUGEINT"


_SUMMARY_CTE = f"""bm AS (SELECT DISTINCT * FROM bank_months),
bg AS (
  SELECT applicant_id, count(credits) AS nc, count(debits) AS nd, count(balance) AS nb,
         sum({_u('credits')}) AS sc_u, sum({_u('debits')}) AS sd_u, sum({_u('balance')}) AS sb_u,
         stddev_samp(credits) AS sc, min(balance) AS minb,
         count(*) FILTER (WHERE credits > 0) AS pos, count(*) FILTER (WHERE balance < 0) AS neg, sum(bounces) AS bounces
  FROM bm GROUP BY 1),
bh AS (SELECT *, CASE WHEN nc > 0 THEN {_money_mean('sc_u', 'nc')} END AS mc,
              CASE WHEN nd > 0 THEN {_money_mean('sd_u', 'nd')} END AS md FROM bg),
summary AS (
  SELECT applicant_id, greatest(nc, nd, nb)::INTEGER AS analysis_period_months,
         CASE WHEN nc > 0 THEN mc END AS avg_monthly_credits, CASE WHEN nc > 0 THEN mc END AS avg_salary_credit,
         CASE WHEN nc > 0 THEN pos END::INTEGER AS salary_months_detected,
         CASE WHEN nc > 0 THEN CASE WHEN nc = 1 OR mc <= 0 THEN 1.0 ELSE round_even(greatest(0.0, 1.0 - sc / mc), 4) END END
           AS income_stability_score,
         CASE WHEN nd > 0 THEN md END AS avg_monthly_debits, CASE WHEN nd > 0 THEN md END AS avg_monthly_expenses,
         CASE WHEN nc > 0 AND nc = nd THEN {_money_mean('sc_u - sd_u', 'nc')} END AS avg_monthly_cashflow,
         CASE WHEN nc > 0 AND nd > 0 AND mc <> 0 AND md <> 0 THEN round_even(md / mc, 4) END AS expense_to_income_ratio,
         CASE WHEN nb > 0 THEN {_money_mean('sb_u', 'nb')} END AS avg_monthly_balance,
         CASE WHEN nb > 0 THEN round_even(minb, 2) END AS min_monthly_balance,
         CASE WHEN nb > 0 THEN neg END::INTEGER AS negative_balance_frequency,
         bounces::BIGINT AS bounce_count
  FROM bh)"""

BANK_STATEMENT_SUMMARY_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT * FROM summary
"""


def run_income_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return U.income_verification(t.applications, U.bank_statement_summary(t.bank_months))


def _income_diff(declared: str, detected: str) -> str:
    return f"round_even(abs({declared} - {detected}) / {declared} * 100.0, 2)"


INCOME_VERIFICATION_SQL = f"""
WITH {DISTINCT_APPS}, {_SUMMARY_CTE},
j AS (SELECT apps.application_id, apps.monthly_income_declared AS d, summary.avg_monthly_credits AS x
      FROM apps LEFT JOIN summary USING (applicant_id))
SELECT application_id, d AS declared_income, x AS detected_income,
       CASE WHEN x IS NOT NULL AND d > 0 THEN {_income_diff('d', 'x')} END AS diff_pct,
       CASE WHEN x IS NULL THEN 'MANUAL_REVIEW' WHEN d IS NULL OR d <= 0 THEN 'ERROR'
            WHEN {_income_diff('d', 'x')} <= 10 THEN 'PASS' WHEN {_income_diff('d', 'x')} <= 30 THEN 'MANUAL_REVIEW'
            ELSE 'FAIL' END AS status
FROM j
"""


def run_debt_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return U.debt_analysis(t.applications, t.obligations)


_R = 14.0 / 12 / 100
_OBLIGATIONS_CTE = """ob AS (
  SELECT applicant_id, sum(emi) AS tot, count(*) AS cnt
  FROM (SELECT DISTINCT ON (obligation_id) * FROM obligations) WHERE emi IS NOT NULL GROUP BY 1)"""


def _debt_select(income: str, p: str, n: str, total: str) -> str:
    emi = f"round_even({p} * {_R!r} * pow({1 + _R!r}, {n}) / (pow({1 + _R!r}, {n}) - 1), 2)"
    ok = f"coalesce({income} > 0 AND {p} > 0 AND {n} > 0 AND {total} >= 0, false)"
    pdti = f"round_even(round_even({total} + {emi}, 2) / {income}, 4)"
    return f"""CASE WHEN {ok} THEN round_even({total} / {income}, 4) END AS dti,
       CASE WHEN {ok} THEN round_even({p} / (12.0 * {income}), 4) END AS lti,
       CASE WHEN {ok} THEN {emi} END AS new_emi,
       CASE WHEN {ok} THEN round_even({total} + {emi}, 2) END AS projected_total_emi,
       CASE WHEN {ok} THEN {pdti} END AS projected_dti,
       CASE WHEN {ok} THEN CASE WHEN {pdti} < 0.30 THEN 'LOW_DEBT' WHEN {pdti} < 0.50 THEN 'MODERATE_DEBT'
                                WHEN {pdti} < 0.60 THEN 'HIGH_DEBT' ELSE 'VERY_HIGH_DEBT' END END AS band,
       CASE WHEN NOT {ok} THEN 'INVALID_INPUT' END AS error"""


DEBT_ANALYSIS_SQL = f"""
WITH {DISTINCT_APPS}, {_OBLIGATIONS_CTE},
j AS (SELECT apps.*, coalesce(ob.tot, 0.0) AS total, coalesce(ob.cnt, 0) AS cnt FROM apps LEFT JOIN ob USING (applicant_id))
SELECT application_id, total AS existing_emi_total, cnt AS obligation_count,
       {_debt_select('monthly_income_declared', 'loan_amount_requested', 'loan_tenure_months', 'total')}
FROM j
"""


def run_latest_bureau_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.latest_bureau_report(Tables(spark, tables_dir).bureau_reports)


_BUREAU_CTE = """bur AS (
  SELECT * EXCLUDE (rn, bureau_name) FROM (
    SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY pulled_at DESC, report_id DESC) AS rn,
           count(*) OVER (PARTITION BY applicant_id) AS n_pulls
    FROM bureau_reports) WHERE rn = 1)"""

LATEST_BUREAU_REPORT_SQL = f"""
WITH {_BUREAU_CTE}
SELECT applicant_id, report_id, pulled_at, credit_score, active_loans, credit_cards, late_payment_count, previous_defaults,
       credit_history_length_months, recent_credit_enquiries, credit_utilization_ratio, n_pulls
FROM bur
"""


def run_credit_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return U.credit_feature_table(t.applications, t.bureau_reports, t.bank_months, t.obligations)


_DOB = strip("date_of_birth")
_BORN = f"CASE WHEN regexp_matches({_DOB}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN try_strptime({_DOB}, '%Y-%m-%d')::DATE END"
_ON = "(submitted_at AT TIME ZONE 'UTC')::DATE"
_AGE = (
    f"CASE WHEN coalesce({_DOB} = '', true) THEN age ELSE "
    f"(year({_ON}) - year({_BORN}) - CASE WHEN month({_ON}) < month({_BORN}) OR (month({_ON}) = month({_BORN}) "
    f"AND day({_ON}) < day({_BORN})) THEN 1 ELSE 0 END)::INTEGER END"
)

CREDIT_FEATURE_TABLE_SQL = f"""
WITH {DISTINCT_APPS}, {_SUMMARY_CTE}, {_OBLIGATIONS_CTE}, {_BUREAU_CTE},
j AS (
  SELECT apps.*, summary.* EXCLUDE (applicant_id), coalesce(ob.tot, 0.0) AS total,
         bur.credit_score, bur.credit_utilization_ratio, bur.late_payment_count, bur.previous_defaults,
         bur.credit_history_length_months, bur.recent_credit_enquiries
  FROM apps LEFT JOIN summary USING (applicant_id) LEFT JOIN ob USING (applicant_id) LEFT JOIN bur USING (applicant_id)),
k AS (SELECT *, {_debt_select('monthly_income_declared', 'loan_amount_requested', 'loan_tenure_months', 'total')} FROM j)
SELECT application_id, {_AGE} AS age, employment_type, employment_length_years, monthly_income_declared AS monthly_income,
       income_stability_score,
       CASE WHEN avg_monthly_credits IS NOT NULL AND monthly_income_declared > 0
            THEN {_income_diff('monthly_income_declared', 'avg_monthly_credits')} END AS declared_vs_detected_income_diff_pct,
       existing_emi_monthly, dti AS debt_to_income_ratio, lti AS loan_to_income_ratio, existing_loan_count, loan_amount_requested,
       credit_score, credit_utilization_ratio, late_payment_count, previous_defaults, credit_history_length_months,
       recent_credit_enquiries, avg_monthly_balance, avg_monthly_cashflow, expense_to_income_ratio, negative_balance_frequency,
       bounce_count
FROM k
"""


def run_application_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all applications into a new current-applications table and return it. To go on with a table of
    earlier jobs, merge into ``CurrentApplications`` on its folder."""
    table = U.CurrentApplications(spark, new_output_path(spark, "current_applications"))
    apps = Tables(spark, tables_dir).applications
    return table.read() if table.merge(apps) else apps.select(*U.APPLICATION_COLUMNS)


APPLICATION_UPSERT_SQL = """
SELECT applicant_id, application_id, submitted_at, full_name, date_of_birth, pan_number, mobile_number, employment_type,
       monthly_income_declared, loan_amount_requested, loan_tenure_months, existing_emi_monthly, existing_loan_count
FROM (SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY submitted_at DESC, application_id DESC) AS rn FROM applications)
WHERE rn = 1
"""


def granted_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications with a known outcome and all features, as they stood at submission: the underwriting model's book."""
    t = Tables(spark, tables_dir)
    outcomes = t.loan_outcomes.where(F.col("defaulted").isin(0, 1)).select("application_id", "observed_at", "defaulted")
    apps = t.applications.join(outcomes, "application_id")
    known = U.assessed_at_submission(apps, t.bureau_reports, t.bank_months, t.obligations).select(
        "application_id", "submitted_at", "observed_at", "defaulted", *U.FEATURE_COLUMNS
    )
    return stored(known, "granted_applications").where(U.with_all_features())


def run_underwriting_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each quarter, fit the underwriting model on the outcomes known before it and compare its scores of the
    quarter's applications with what became of them."""
    return walk_forward(granted_applications(spark, tables_dir))


def walk_forward(book: DataFrame) -> DataFrame:
    """One row per UTC quarter with submissions: sizes, mean PD, AUC, and what the approved loans did. The four
    measures are null where the rows known by then lack a class."""
    submitted, observed = utc_date("submitted_at"), utc_date("observed_at")
    book = book.withColumn("quarter", F.trunc(submitted, "quarter"))
    sizes = book.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("n_test"), count_if(F.col("defaulted") == 1).alias("test_defaults")
    )

    def quarter_scores(quarter: date) -> tuple[int, DataFrame]:
        train = book.where((submitted < F.lit(quarter)) & (observed < F.lit(quarter)))
        scorer = fit_scorer(train, U.APPLICATION_BOOK)
        pd = scorer.pd() if scorer else F.lit(None).cast("double")
        return train.count(), book.where(F.col("quarter") == F.lit(quarter)).select("quarter", "defaulted", pd.alias("pd"))

    # One fit per calendar quarter: their number follows the years covered, not the rows.
    quarters = [r.quarter for r in sizes.select("quarter").sort("quarter").collect()]
    with ThreadPoolExecutor(max_workers=4) as pool:
        fitted = list(pool.map(quarter_scores, quarters))
    known = book.sparkSession.createDataFrame(
        [(q, n) for q, (n, _) in zip(quarters, fitted)], "quarter date, n_train long"
    )
    scores = reduce(DataFrame.unionByName, [s for _, s in fitted], book.select("quarter", "defaulted", F.lit(0.0).alias("pd")).limit(0))
    scores = scores.where(F.col("pd").isNotNull())
    approved = F.col("pd") < SERVED_POLICY.low_cutoff
    results = scores.groupBy("quarter").agg(
        F.avg("pd").alias("mean_pd"),
        count_if(approved).alias("approved"),
        F.avg(F.when(approved, F.col("defaulted"))).alias("approved_default_rate"),
    )
    auc = roc_auc(scores, ["quarter"], score_col="pd").select("quarter", F.col("auc").alias("roc_auc"))
    return sizes.join(known, "quarter").join(results, "quarter", "left").join(auc, "quarter", "left").select(
        "quarter", "n_train", "n_test", "test_defaults", "mean_pd", "roc_auc", "approved", "approved_default_rate"
    )


def run_underwrite_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct application through the whole flow: identity gate, bank,
    income and debt analysis, features, PD and decision.

    The PD comes from a logistic model fitted on all granted loans with a known outcome. Identity FAIL halts
    (REJECT, no PD); identity MANUAL_REVIEW queues (no PD); an application that lacks a feature, or any while no
    model can be fitted, goes to manual review (no PD); the rest follow the served risk policy.
    """
    t = Tables(spark, tables_dir)
    scorer = fit_scorer(granted_applications(spark, tables_dir), U.APPLICATION_BOOK)
    pd = scorer.pd() if scorer else F.lit(None).cast("double")
    identity = identity_checks(
        t.applications, t.pan_registry, t.kyc_results, t.bank_months, t.otp_sessions, t.otp_attempts
    ).select("application_id", F.col("status").alias("identity_status"), F.col("issues").alias("identity_issues"))
    assessed = U.assessed_applications(t.applications, t.bureau_reports, t.bank_months, t.obligations)
    assessed = assessed.select("application_id", "income_status", "debt_band", "debt_error", "projected_dti", *U.FEATURE_COLUMNS)
    # Stored first, so that the model's terms read finished columns instead of repeating how each is computed.
    files = stored(identity.join(assessed, "application_id"), "assessed_applications")
    outcome = (
        F.when(F.col("identity_status") == "FAIL", "IDENTITY_FAIL")
        .when(F.col("identity_status") == "MANUAL_REVIEW", "IDENTITY_REVIEW")
        .when(~U.with_all_features(), "MISSING_INPUT")
        .otherwise("SCORED" if scorer else "NO_MODEL")
    )
    staged = files.withColumn("outcome", outcome)
    scored = F.col("outcome") == "SCORED"
    decided = apply_risk_policy(staged.withColumn("estimated_pd", F.when(scored, pd)))
    return decided.select(
        "application_id",
        "outcome",
        "identity_status",
        "identity_issues",
        "income_status",
        "debt_band",
        "debt_error",
        "projected_dti",
        *U.FEATURE_COLUMNS,
        F.bround("estimated_pd", 6).alias("estimated_pd"),
        "risk_score",
        "risk_tier",
        F.when(F.col("outcome") == "IDENTITY_FAIL", "REJECT").when(scored, F.col("decision")).otherwise("MANUAL REVIEW").alias("decision"),
    )


def run_expected_credit_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PD, exposure and expected loss of every loan that is still running; the totals per risk tier are written beside them.

    The PD is that of the underwriting model. A loan that lacks a feature gets the default rate of all loans with a
    known outcome.
    """
    t = Tables(spark, tables_dir)
    scorer = fit_scorer(granted_applications(spark, tables_dir), U.APPLICATION_BOOK)
    pd = scorer.pd() if scorer else F.lit(None).cast("double")
    ended = t.loan_outcomes.where(F.col("defaulted").isin(0, 1)).join(t.applications.select("application_id").distinct(), "application_id")
    book_rate = ended.agg(F.avg("defaulted")).first()[0]
    open_loans = t.loan_outcomes.where(F.col("defaulted").isNull()).select("application_id")
    features = U.credit_feature_table(t.applications.join(open_loans, "application_id", "left_semi"), t.bureau_reports, t.bank_months, t.obligations)
    losses = stored(expected_loss(stored(features, "running_loans"), pd, U.with_all_features(), book_rate), "expected_losses")
    loss_by_tier(losses).write.parquet(new_output_path(spark, "loss_by_tier"))
    return losses
