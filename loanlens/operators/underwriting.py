"""Per-applicant underwriting: bank-statement summary, income verification,
debt analysis, the latest bureau report, the current-application table and the
22-feature model input.

Child tables are aggregated to one row per applicant before any join; the
aggregates are map-side combinable, so the placeholder applicant that holds a
large share of statement rows is reduced in every task before the shuffle.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import count_if, is_missing, micros, money_mean, safe_ratio, strip_ws, utc_date
from loanlens.spec import BookLayout

ANNUAL_RATE_PCT = 14.0

# Projected-DTI bands: (upper bound, label), checked in order; beyond the last is VERY_HIGH_DEBT.
DEBT_BANDS = [(0.30, "LOW_DEBT"), (0.50, "MODERATE_DEBT"), (0.60, "HIGH_DEBT")]

APPLICATION_COLUMNS = [
    "applicant_id", "application_id", "submitted_at", "full_name", "date_of_birth", "pan_number", "mobile_number",
    "employment_type", "monthly_income_declared", "loan_amount_requested", "loan_tenure_months",
    "existing_emi_monthly", "existing_loan_count",
]


def _statement_totals() -> list[Column]:
    c, d, b = F.col("credits"), F.col("debits"), F.col("balance")
    return [
        F.count(c).alias("_nc"),
        F.count(d).alias("_nd"),
        F.count(b).alias("_nb"),
        F.sum(micros(c)).alias("_sc_u"),
        F.sum(micros(d)).alias("_sd_u"),
        F.sum(micros(b)).alias("_sb_u"),
        F.min(b).alias("_minb"),
        count_if(c > 0).alias("_pos"),
        count_if(b < 0).alias("_neg"),
        F.sum("bounces").alias("bounce_count"),
    ]


def _statement_measures() -> dict[str, Column]:
    """The measures of a row of statement totals; ``_sc`` is the sample deviation of its credits."""
    # Means are exact (summed in micros) and rounded half-even to cents.
    mc, md = money_mean(F.col("_sc_u"), F.col("_nc")), money_mean(F.col("_sd_u"), F.col("_nd"))
    has_c, has_d, has_b = F.col("_nc") > 0, F.col("_nd") > 0, F.col("_nb") > 0
    stability = F.when(
        has_c,
        F.when((F.col("_nc") == 1) | (mc <= 0), F.lit(1.0)).otherwise(
            F.bround(F.greatest(F.lit(0.0), F.lit(1.0) - F.col("_sc") / mc), 4)
        ),
    )
    cashflow = money_mean(F.col("_sc_u") - F.col("_sd_u"), F.col("_nc"))
    return {
        "analysis_period_months": F.greatest("_nc", "_nd", "_nb").cast("int"),
        "avg_monthly_credits": F.when(has_c, mc),
        "avg_salary_credit": F.when(has_c, mc),
        "salary_months_detected": F.when(has_c, F.col("_pos")).cast("int"),
        "income_stability_score": stability,
        "avg_monthly_debits": F.when(has_d, md),
        "avg_monthly_expenses": F.when(has_d, md),
        "avg_monthly_cashflow": F.when(has_c & (F.col("_nc") == F.col("_nd")), cashflow),
        "expense_to_income_ratio": F.when(has_c & has_d & (mc != 0) & (md != 0), F.bround(md / mc, 4)),
        "avg_monthly_balance": F.when(has_b, money_mean(F.col("_sb_u"), F.col("_nb"))),
        "min_monthly_balance": F.when(has_b, F.bround("_minb", 2)),
        "negative_balance_frequency": F.when(has_b, F.col("_neg")).cast("int"),
        "bounce_count": F.col("bounce_count").cast("long"),
    }


def bank_statement_summary(bank_months: DataFrame) -> DataFrame:
    """13 cash-flow measures per applicant (money to 2 decimals, ratios to 4)."""
    totals = bank_months.dropDuplicates().groupBy("applicant_id").agg(
        *_statement_totals(), F.stddev_samp("credits").alias("_sc")
    )
    return totals.select("applicant_id", *[c.alias(name) for name, c in _statement_measures().items()])


def income_check(declared: Column, detected: Column) -> tuple[Column, Column]:
    """(diff_pct, status) for declared and detected monthly income."""
    diff = F.bround(F.abs(declared - detected) / declared * F.lit(100.0), 2)
    bad_declared = declared.isNull() | (declared <= 0)
    status = (
        F.when(detected.isNull(), "MANUAL_REVIEW")
        .when(bad_declared, "ERROR")
        .when(diff <= 10, "PASS")
        .when(diff <= 30, "MANUAL_REVIEW")
        .otherwise("FAIL")
    )
    return F.when(detected.isNotNull() & ~bad_declared, diff), status


def income_verification(apps: DataFrame, summary: DataFrame) -> DataFrame:
    a = apps.dropDuplicates(["application_id"]).select("application_id", "applicant_id", "monthly_income_declared")
    j = a.join(summary.select("applicant_id", "avg_monthly_credits"), "applicant_id", "left")
    diff, status = income_check(F.col("monthly_income_declared"), F.col("avg_monthly_credits"))
    return j.select(
        "application_id",
        F.col("monthly_income_declared").alias("declared_income"),
        F.col("avg_monthly_credits").alias("detected_income"),
        diff.alias("diff_pct"),
        status.alias("status"),
    )


def obligation_totals(obligations: DataFrame) -> DataFrame:
    """applicant_id -> existing EMI total and count (distinct obligations, null EMI ignored)."""
    o = obligations.dropDuplicates(["obligation_id"]).filter(F.col("emi").isNotNull())
    return o.groupBy("applicant_id").agg(F.sum("emi").alias("existing_emi_total"), F.count(F.lit(1)).alias("obligation_count"))


def level_instalment(principal: Column, months: Column, annual_rate_pct: float = ANNUAL_RATE_PCT) -> Column:
    """Level monthly instalment of an amortising loan, not rounded."""
    r = annual_rate_pct / 12 / 100
    growth = F.pow(F.lit(1.0 + r), months.cast("double"))
    return principal * F.lit(r) * growth / (growth - 1)


def instalment(principal: Column, months: Column, annual_rate_pct: float = ANNUAL_RATE_PCT) -> Column:
    """Level monthly instalment of an amortising loan, to 2 decimals."""
    return F.bround(level_instalment(principal, months, annual_rate_pct), 2)


def debt_measures(income: Column, principal: Column, months: Column, total: Column, annual_rate_pct: float = ANNUAL_RATE_PCT) -> dict[str, Column]:
    ok = (income > 0) & (principal > 0) & (months > 0) & (total >= 0) & F.lit(annual_rate_pct > 0)
    ok = F.coalesce(ok, F.lit(False))
    emi = instalment(principal, months, annual_rate_pct)
    projected = F.bround(total + emi, 2)
    pdti = F.bround(projected / income, 4)
    band = F.lit("VERY_HIGH_DEBT")
    for bound, label in reversed(DEBT_BANDS):
        band = F.when(pdti < bound, label).otherwise(band)
    return {
        "dti": F.when(ok, F.bround(total / income, 4)),
        "lti": F.when(ok, F.bround(principal / (F.lit(12.0) * income), 4)),
        "new_emi": F.when(ok, emi),
        "projected_total_emi": F.when(ok, projected),
        "projected_dti": F.when(ok, pdti),
        "band": F.when(ok, band),
        "error": F.when(~ok, F.lit("INVALID_INPUT")),
    }


def debt_analysis(apps: DataFrame, obligations: DataFrame, annual_rate_pct: float = ANNUAL_RATE_PCT) -> DataFrame:
    a = apps.dropDuplicates(["application_id"]).select(
        "application_id", "applicant_id", "monthly_income_declared", "loan_amount_requested", "loan_tenure_months"
    )
    j = a.join(obligation_totals(obligations), "applicant_id", "left")
    total = F.coalesce(F.col("existing_emi_total"), F.lit(0.0))
    m = debt_measures(F.col("monthly_income_declared"), F.col("loan_amount_requested"), F.col("loan_tenure_months"), total, annual_rate_pct)
    return j.select(
        "application_id",
        total.alias("existing_emi_total"),
        F.coalesce(F.col("obligation_count"), F.lit(0).cast("long")).alias("obligation_count"),
        *[c.alias(k) for k, c in m.items()],
    )


BUREAU_MEASURES = [
    "credit_score", "active_loans", "credit_cards", "late_payment_count", "previous_defaults",
    "credit_history_length_months", "recent_credit_enquiries", "credit_utilization_ratio",
]


def latest_bureau_report(bureau: DataFrame) -> DataFrame:
    """The whole latest pull per applicant (latest pulled_at, ties to the larger
    report_id) and the applicant's number of pulls."""
    row = F.struct("report_id", "pulled_at", *BUREAU_MEASURES)
    return bureau.groupBy("applicant_id").agg(
        F.max_by(row, F.struct("pulled_at", "report_id")).alias("_r"), F.count(F.lit(1)).alias("n_pulls")
    ).select("applicant_id", "_r.*", "n_pulls")


def latest_application(apps: DataFrame) -> DataFrame:
    """One row per applicant: the application with the latest submitted_at, ties
    to the larger application_id. Max is order-free and idempotent, so any batch
    split or replay of the input gives the same table."""
    cols = [c for c in APPLICATION_COLUMNS if c != "applicant_id"]
    return apps.groupBy("applicant_id").agg(
        F.max_by(F.struct(*cols), F.struct("submitted_at", "application_id")).alias("_a")
    ).select("applicant_id", "_a.*")


def birth_date(dob_text: Column) -> Column:
    """The date of a Y-M-D text (1- or 2-digit month and day, surrounding white space ignored); null when unreadable."""
    t = strip_ws(dob_text)
    m = F.regexp_extract(t, r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 0)
    return F.when(m != "", F.try_to_date(t, "yyyy-M-d"))


def completed_years(dob_text: Column, on_date: Column) -> Column:
    """Completed years from a Y-M-D text date to ``on_date``; null when unreadable."""
    born = birth_date(dob_text)
    before_birthday = (F.month(on_date) < F.month(born)) | (
        (F.month(on_date) == F.month(born)) & (F.dayofmonth(on_date) < F.dayofmonth(born))
    )
    return (F.year(on_date) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def application_age(dob_text: Column, submitted_at: Column, stored_age: Column) -> Column:
    """Age at submission (UTC date); a null or empty date falls back to the stored age."""
    empty = F.coalesce(strip_ws(dob_text) == "", F.lit(True))
    return F.when(empty, stored_age.cast("int")).otherwise(completed_years(dob_text, utc_date(submitted_at)))


# The model input, in its fixed order.
FEATURE_COLUMNS = [
    "age", "employment_type", "employment_length_years", "monthly_income", "income_stability_score",
    "declared_vs_detected_income_diff_pct", "existing_emi_monthly", "debt_to_income_ratio", "loan_to_income_ratio",
    "existing_loan_count", "loan_amount_requested", "credit_score", "credit_utilization_ratio", "late_payment_count",
    "previous_defaults", "credit_history_length_months", "recent_credit_enquiries", "avg_monthly_balance",
    "avg_monthly_cashflow", "expense_to_income_ratio", "negative_balance_frequency", "bounce_count",
]


APPLICATION_BOOK = BookLayout(
    "applications",
    "application_id",
    tuple(c for c in FEATURE_COLUMNS if c != "employment_type"),
    ("employment_type",),
)


def with_all_features() -> Column:
    """Whether no feature is null or NaN."""
    numbers = [~is_missing(F.col(c).cast("double"), True) for c in APPLICATION_BOOK.numeric_fields]
    return reduce(lambda a, b: a & b, numbers, F.col("employment_type").isNotNull())


def assessed(rows: DataFrame) -> DataFrame:
    """Adds age, income and debt measures to applications that carry their applicant's statement measures, obligation
    total and latest bureau report, with the features under their final names."""
    declared = F.col("monthly_income_declared")
    diff, income_status = income_check(declared, F.col("avg_monthly_credits"))
    debt = debt_measures(
        declared, F.col("loan_amount_requested"), F.col("loan_tenure_months"), F.coalesce("existing_emi_total", F.lit(0.0))
    )
    return rows.withColumns({
        "age": application_age(F.col("date_of_birth"), F.col("submitted_at"), F.col("age")),
        "monthly_income": declared,
        "declared_vs_detected_income_diff_pct": diff,
        "income_status": income_status,
        "debt_to_income_ratio": debt["dti"],
        "loan_to_income_ratio": debt["lti"],
        "projected_dti": debt["projected_dti"],
        "debt_band": debt["band"],
        "debt_error": debt["error"],
    })


def assessed_applications(apps: DataFrame, bureau: DataFrame, bank_months: DataFrame, obligations: DataFrame) -> DataFrame:
    """Distinct applications, assessed on all that is known of the applicant today. Each source is reduced to one row
    per applicant, then left-joined once."""
    return assessed(
        apps.dropDuplicates(["application_id"])
        .join(bank_statement_summary(bank_months), "applicant_id", "left")
        .join(obligation_totals(obligations), "applicant_id", "left")
        .join(latest_bureau_report(bureau), "applicant_id", "left")
    )


def credit_feature_table(apps: DataFrame, bureau: DataFrame, bank_months: DataFrame, obligations: DataFrame) -> DataFrame:
    """The 22 model features per distinct application. No name, id, phone or verification flag is among them."""
    return assessed_applications(apps, bureau, bank_months, obligations).select("application_id", *FEATURE_COLUMNS)


def assessed_at_submission(apps: DataFrame, bureau: DataFrame, bank_months: DataFrame, obligations: DataFrame) -> DataFrame:
    """Distinct applications, assessed only on what was dated up to their own submission.

    Statement months (totals per applicant and month), obligations, bureau pulls and applications form one time line
    per applicant. Running totals along it give every application its past in a single shuffle, and an applicant's
    applications are never paired with all of their records.
    """
    c = F.col("credits")
    months = bank_months.dropDuplicates().groupBy("applicant_id", "month").agg(
        *_statement_totals(), F.sum(c).alias("_sum"), F.sum(c * c).alias("_squares")
    )
    months = months.withColumn("_at", F.unix_date("month").cast("long") * 86_400_000_000).drop("month")
    report = F.struct(*BUREAU_MEASURES).alias("_report")
    pulls = bureau.select("applicant_id", F.unix_micros("pulled_at").alias("_at"), F.col("report_id").alias("_tie"), report)
    emis = obligations.dropDuplicates(["obligation_id"]).select(
        "applicant_id", F.unix_micros("reported_at").alias("_at"), F.col("emi").alias("_emi")
    )
    own = F.struct(*apps.columns).alias("_own")
    submitted = apps.dropDuplicates(["application_id"]).select("applicant_id", F.unix_micros("submitted_at").alias("_at"), own)
    line = submitted.unionByName(months, True).unionByName(pulls, True).unionByName(emis, True)
    # At equal times the records come before the application.
    past = (
        Window.partitionBy("applicant_id")
        .orderBy("_at", F.col("_own").isNotNull(), "_tie")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = ["_nc", "_nd", "_nb", "_sc_u", "_sd_u", "_sb_u", "_pos", "_neg", "bounce_count", "_sum", "_squares"]
    known = line.select(
        "_own",
        *[F.sum(name).over(past).alias(name) for name in sums],
        F.min("_minb").over(past).alias("_minb"),
        F.sum("_emi").over(past).alias("existing_emi_total"),
        F.last("_report", ignorenulls=True).over(past).alias("_report"),
    ).where(F.col("_own").isNotNull())
    spread = F.greatest(F.col("_squares") - safe_ratio(F.col("_sum") * F.col("_sum"), F.col("_nc")), F.lit(0.0))
    known = known.withColumn("_sc", F.sqrt(safe_ratio(spread, F.col("_nc") - 1)))
    measures = [m.alias(name) for name, m in _statement_measures().items()]
    return assessed(known.select("_own.*", "existing_emi_total", "_report.*", *measures))


class CurrentApplications:
    """A table of the latest application per applicant, kept in Parquet folders under ``root``.

    Applicants are dealt by hash into parts, as many as the first merge needs at ``rows_per_part``; the manifest
    keeps their number. A merge rewrites only the parts that incoming rows touch and then
    writes a manifest that names the folder of every part; readers follow the newest complete manifest. A later
    job on the same ``root`` goes on from there. The latest application is an order-free maximum, so merging in
    any split, or a batch again, gives the same table. One job may merge at a time.
    """

    # Rows of the first merge for each part, with room for the table to grow.
    ROWS_PER_PART = 250_000

    def __init__(self, spark, root: str, rows_per_part: int = ROWS_PER_PART):
        self.spark, self.root, self.rows_per_part = spark, root.rstrip("/"), rows_per_part

    def _manifest(self) -> tuple[int, int, dict[int, str]]:
        """Newest version, number of parts and the folder of each part; version 0 has none."""
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/manifest=*/_SUCCESS")
        found = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place) or []
        versions = [int(f.getPath().getParent().getName().partition("=")[2]) for f in found]
        if not versions:
            return 0, 0, {}
        rows = self.spark.read.parquet(f"{self.root}/manifest={max(versions)}").collect()
        return max(versions), rows[0].parts, {r.part: r.folder for r in rows}

    def read(self) -> DataFrame:
        version, _, folders = self._manifest()
        if not version:
            raise ValueError("the current table has no version yet")
        return self.spark.read.parquet(*sorted(folders.values()))

    def merge(self, incoming: DataFrame) -> int:
        """Merge rows and return the new version; without rows the table stays as it is."""
        version, parts, folders = self._manifest()
        rows = incoming.select(*APPLICATION_COLUMNS)
        parts = parts or max(1, -(-rows.count() // self.rows_per_part))
        part = F.pmod(F.xxhash64("applicant_id"), F.lit(parts)).cast("int")
        touched = [r.part for r in rows.select(part.alias("part")).distinct().collect()]
        if not touched:
            return version
        if old := {p: folders[p] for p in touched if p in folders}:
            rows = self.spark.read.parquet(*sorted(old.values())).unionByName(rows)
        data = f"{self.root}/data-{uuid.uuid4().hex}"
        latest_application(rows).withColumn("part", part).repartition(len(touched), "part").write.partitionBy("part").parquet(data)
        folders |= {p: f"{data}/part={p}" for p in touched}
        manifest = self.spark.createDataFrame([(p, f, parts) for p, f in sorted(folders.items())], "part int, folder string, parts int")
        manifest.coalesce(1).write.parquet(f"{self.root}/manifest={version + 1}")
        return version + 1
