"""Profiling jobs over the two labelled loan books (coded and retail)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.functions.columns import utc_date
from loanlens.operators import profiling as P
from loanlens.operators.incremental import ProfileStore
from loanlens.operators.quality import clean_retail_rows
from loanlens.operators.redundancy import feature_redundancy
from loanlens.operators.risk_bands import optimal_risk_bands
from loanlens.session import new_output_path
from loanlens.sources.tables import Tables

_RN = spec.RETAIL_NUMERIC
_CODES = spec.CODE_FIELDS
_CODED_COLS = [spec.CODED_ID] + spec.CODED_FIELDS + [spec.LABEL]
_CODED_TYPES = {spec.CODED_ID: "bigint", spec.LABEL: "int", **{f: "double" for f in spec.NUMERIC_FIELDS}, **{f: "string" for f in _CODES}}
_RETAIL_COLS = [
    "applicant_id", "age", "monthly_income", "loan_amount", "loan_term_months", "existing_emi", "credit_score",
    "credit_utilization_pct", "late_payment_count", "previous_defaults", "employment_years",
    "average_bank_balance", "monthly_expenses", "employment_type", "debt_to_income_ratio", "defaulted",
]
_RETAIL_FLOAT = {"debt_to_income_ratio"}


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def run_table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.table_overview(Tables(spark, tables_dir).coded_applicants, spec.CODED_ID, spec.LABEL)


def _overview_part(i: int, c: str) -> str:
    t = _CODED_TYPES[c]
    role = {spec.CODED_ID: "id", spec.LABEL: "target"}.get(c, "numeric" if t == "double" else "categorical")
    present = f"{c} IS NOT NULL AND NOT isnan({c})" if t == "double" else f"{c} IS NOT NULL"
    return (
        f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, '{role}' AS role, "
        f"count(*) FILTER (WHERE {present}) AS non_null, count(DISTINCT {c}) FILTER (WHERE {present}) AS distinct_count, "
        f"true AS type_matches_role FROM coded_applicants"
    )


TABLE_OVERVIEW_SQL = _union([_overview_part(i, c) for i, c in enumerate(_CODED_COLS)])


def run_missing_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.missing_value_report(t.coded_applicants, "coded").unionByName(
        P.missing_value_report(t.retail_loans, "retail")
    )


def _missing_part(dataset: str, table: str, c: str, floating: bool) -> str:
    cond = f"{c} IS NULL OR isnan({c})" if floating else f"{c} IS NULL"
    return (
        f"SELECT '{dataset}' AS dataset, '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing, "
        f"round_even(100.0 * (count(*) FILTER (WHERE {cond}) / count(*)), 2) AS missing_pct FROM {table}"
    )


MISSING_VALUE_REPORT_SQL = _union(
    [_missing_part("coded", "coded_applicants", c, _CODED_TYPES[c] == "double") for c in _CODED_COLS]
    + [_missing_part("retail", "retail_loans", c, c in _RETAIL_FLOAT) for c in _RETAIL_COLS]
)


def run_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.duplicate_report(t.coded_applicants, "coded", spec.CODED_ID).unionByName(
        P.duplicate_report(t.retail_loans, "retail", spec.RETAIL_ID)
    )


def _dup_part(dataset: str, table: str, id_col: str) -> str:
    return (
        f"SELECT '{dataset}' AS dataset, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) "
        f"AS duplicate_rows, count({id_col}) - count(DISTINCT {id_col}) AS duplicate_ids, count(DISTINCT {id_col}) AS distinct_ids "
        f"FROM {table}"
    )


DUPLICATE_REPORT_SQL = _union([_dup_part("coded", "coded_applicants", "record_id"), _dup_part("retail", "retail_loans", "applicant_id")])


def run_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.class_balance(t.coded_applicants, "coded").unionByName(P.class_balance(t.retail_loans, "retail"))


def _balance_part(dataset: str, table: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, labelled, n_good, n_default,
       round_even(n_good / labelled, 4) AS good_share, round_even(n_default / labelled, 4) AS default_rate,
       CASE WHEN n_default > 0 THEN round_even(n_good / n_default, 2) END AS good_to_bad,
       CASE WHEN n_default / labelled > 0.30 THEN 'HIGH_DEFAULT_RATE'
            WHEN n_default / labelled < 0.15 THEN 'STRONGLY_IMBALANCED' ELSE 'MODERATE' END AS verdict
FROM (SELECT count(defaulted) AS labelled, count(*) FILTER (WHERE defaulted = 0) AS n_good,
             count(*) FILTER (WHERE defaulted = 1) AS n_default FROM {table})"""


CLASS_BALANCE_SQL = _union([_balance_part("coded", "coded_applicants"), _balance_part("retail", "retail_loans")])


def run_dataset_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.dataset_profile(t.coded_applicants, "coded", spec.CODED_ID).unionByName(
        P.dataset_profile(t.retail_loans, "retail", spec.RETAIL_ID)
    )


def _comparison_part(dataset: str, table: str, cols: list[str], floating: set[str], n_num: int, n_cat: int) -> str:
    missing = " + ".join(
        f"(CASE WHEN {c} IS NULL{' OR isnan(' + c + ')' if c in floating else ''} THEN 1 ELSE 0 END)" for c in cols
    )
    return f"""
SELECT '{dataset}' AS dataset, count(*) AS rows, {len(cols)} AS n_columns, {n_num} AS numeric_features,
       {n_cat} AS categorical_features, count(*) FILTER (WHERE defaulted = 1) AS n_default,
       count(*) FILTER (WHERE defaulted = 0) AS n_good,
       round_even(count(*) FILTER (WHERE defaulted = 1) / count(defaulted), 4) AS default_rate,
       sum({missing})::BIGINT AS missing_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows
FROM {table}"""


DATASET_COMPARISON_SQL = _union(
    [
        _comparison_part("coded", "coded_applicants", _CODED_COLS, set(spec.NUMERIC_FIELDS), 7, 13),
        _comparison_part("retail", "retail_loans", _RETAIL_COLS, _RETAIL_FLOAT, 13, 1),
    ]
)


def run_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.numeric_summary(Tables(spark, tables_dir).retail_loans, _RN)


def _summary_part(c: str) -> str:
    v = f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END"
    return (
        f"SELECT '{c}' AS column_name, count(x) AS n, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, "
        f"min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, "
        f"max(x) AS max, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, "
        f"CASE WHEN count(x) >= 3 THEN CASE WHEN var_pop(x) = 0 THEN 0.0 ELSE skewness(x) END END AS skewness "
        f"FROM (SELECT {v} AS x FROM retail_loans)"
    )


NUMERIC_SUMMARY_SQL = _union([_summary_part(c) for c in _RN])


def run_coded_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary, outliers and distribution of the coded book's numeric fields in one report."""
    return P.numeric_profile(Tables(spark, tables_dir).coded_applicants, spec.NUMERIC_FIELDS)


def _profile_part(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, n, mean, std, mn AS min, q1, median, q3, mx AS max, q3 - q1 AS iqr,
       CASE WHEN n >= 3 THEN CASE WHEN mn = mx THEN 0 ELSE skew END END AS skewness,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       len(list_filter(vs, lambda v: v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))) AS n_outliers,
       [len(list_filter(vs, lambda v: least(floor((v - lo) * 20 / w), 19) = b)) FOR b IN range(20)] AS bin_counts
FROM (SELECT *, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN 1 ELSE mx - mn END AS w
      FROM (SELECT count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn, max(x) AS mx, quantile_cont(x, 0.25) AS q1,
                   quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, skewness(x) AS skew, list(x) AS vs
            FROM (SELECT {c}::DOUBLE AS x FROM coded_applicants WHERE isfinite({c}::DOUBLE))))"""


CODED_NUMERIC_PROFILE_SQL = _union([_profile_part(c) for c in spec.NUMERIC_FIELDS])


def run_category_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.category_frequencies(Tables(spark, tables_dir).coded_applicants, _CODES)


CATEGORY_FREQUENCIES_SQL = (
    "WITH l AS (\n"
    + _union([f"SELECT '{c}' AS column_name, {c} AS value FROM coded_applicants WHERE {c} IS NOT NULL" for c in _CODES])
    + """),
g AS (SELECT column_name, value, count(*) AS count FROM l GROUP BY 1, 2)
SELECT column_name, value, count, round_even(count / sum(count) OVER (PARTITION BY column_name), 4) AS share,
       count(*) OVER (PARTITION BY column_name) AS cardinality,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "C") AS INTEGER) AS freq_rank
FROM g"""
)


def run_default_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.default_rate_by_category(Tables(spark, tables_dir).coded_applicants, _CODES)


DEFAULT_RATE_BY_CATEGORY_SQL = (
    "WITH l AS (\n"
    + _union(
        [
            f"SELECT '{c}' AS column_name, {c} AS value, defaulted FROM coded_applicants WHERE {c} IS NOT NULL AND defaulted IS NOT NULL"
            for c in _CODES
        ]
    )
    + """)
SELECT column_name, value, count(*) AS applicants, count(*) FILTER (WHERE defaulted = 1) AS defaults,
       round_even(count(*) FILTER (WHERE defaulted = 1) / count(*), 4) AS rate
FROM l GROUP BY 1, 2"""
)


def _long_retail(keep_label: bool = False, labelled_only: bool = False) -> str:
    cols = ", defaulted" if keep_label else ""
    where = " AND defaulted IS NOT NULL" if labelled_only else ""
    return _union(
        [
            f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value{cols} FROM retail_loans WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE){where}"
            for c in _RN
        ]
    )


def run_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.histogram(Tables(spark, tables_dir).retail_loans, _RN)


HISTOGRAM_SQL = f"""
WITH l AS ({_long_retail()}),
b AS (SELECT column_name, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM l GROUP BY 1),
c AS (SELECT l.column_name, least(greatest(floor((value - lo) * 15 / (hi - lo)) + 1, 1), 15)::INTEGER AS bin, count(*) AS n
      FROM l JOIN b USING (column_name) GROUP BY 1, 2),
g AS (SELECT column_name, lo, hi, unnest(range(1, 16))::INTEGER AS bin FROM b)
SELECT g.column_name, g.bin, lo + (g.bin - 1) * ((hi - lo) / 15) AS lower, lo + g.bin * ((hi - lo) / 15) AS upper,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (column_name, bin)
"""


def run_density_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.density_by_class(Tables(spark, tables_dir).retail_loans, _RN)


DENSITY_BY_CLASS_SQL = f"""
WITH l AS ({_long_retail(True, True)}),
s AS (SELECT column_name, defaulted, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h,
             min(value) AS mn, max(value) AS mx
      FROM l GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2),
g AS (SELECT column_name, defaulted, n, h, unnest(range(0, 200)) AS i, mn - 3 * h AS start, mx + 3 * h AS stop FROM s),
x AS (SELECT *, CASE WHEN i = 199 THEN stop ELSE start + i * ((stop - start) / 199) END AS x FROM g)
SELECT x.column_name, x.defaulted::INTEGER AS defaulted, x.i::INTEGER AS grid_index, x.x,
       sum(exp(-(((x.x - l.value) / x.h) * ((x.x - l.value) / x.h)) / 2)) / (x.n * x.h * sqrt(2 * pi())) AS density
FROM x JOIN l USING (column_name, defaulted)
GROUP BY x.column_name, x.defaulted, x.i, x.x, x.n, x.h
"""


def run_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.box_stats(Tables(spark, tables_dir).retail_loans, _RN)


BOX_STATS_SQL = f"""
WITH l AS ({_long_retail(True, True)}),
q AS (SELECT column_name, defaulted, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1, 2)
SELECT q.column_name, q.defaulted::INTEGER AS defaulted, q.n, q1, median, q3, q3 - q1 AS iqr,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN l USING (column_name, defaulted)
GROUP BY q.column_name, q.defaulted, q.n, q1, median, q3
"""


def run_iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fences and outlier counts per feature; the flagged rows are written beside them, none removed."""
    flag_retail_outliers(spark, tables_dir).write.parquet(new_output_path(spark, "flagged_retail_loans"))
    return P.iqr_outliers(Tables(spark, tables_dir).retail_loans, _RN)


def flag_retail_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every retail row, kept, with one outlier flag per numeric feature."""
    return P.flag_iqr_outliers(Tables(spark, tables_dir).retail_loans, _RN)


IQR_OUTLIERS_SQL = f"""
WITH l AS ({_long_retail()}),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.column_name, q1, q3, iqr, lower_fence, upper_fence,
       count(*) FILTER (WHERE value < lower_fence) AS n_below, count(*) FILTER (WHERE value > upper_fence) AS n_above,
       count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS n_outliers,
       round_even(100.0 * (count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) / count(*)), 2) AS outlier_pct
FROM f JOIN l USING (column_name) GROUP BY f.column_name, q1, q3, iqr, lower_fence, upper_fence
"""


def run_class_feature_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.class_feature_comparison(Tables(spark, tables_dir).retail_loans, _RN)


CLASS_FEATURE_COMPARISON_SQL = f"""
WITH l AS ({_long_retail(True, True)}),
m AS (SELECT column_name, round_even(avg(value) FILTER (WHERE defaulted = 0), 2) AS mean_good,
             round_even(avg(value) FILTER (WHERE defaulted = 1), 2) AS mean_default,
             quantile_cont(value, 0.5) FILTER (WHERE defaulted = 0) AS median_good,
             quantile_cont(value, 0.5) FILTER (WHERE defaulted = 1) AS median_default
      FROM l GROUP BY 1)
SELECT column_name, mean_good, mean_default, median_good, median_default,
       CASE WHEN mean_good <> 0 THEN round_even((mean_default - mean_good) / abs(mean_good) * 100, 1) END AS diff_pct
FROM m
"""


def run_default_rate_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.default_rate_by_band(Tables(spark, tables_dir).retail_loans)


def _band_part(feature: str, order: int, lo: str, hi: str) -> str:
    inside = f"{feature} > {lo} AND {feature} <= {hi}"
    return (
        f"SELECT '{feature}' AS feature, {order} AS band_order, '({lo}, {hi}]' AS band, "
        f"count(*) FILTER (WHERE {inside}) AS applicants, count(*) FILTER (WHERE {inside} AND defaulted = 1) AS defaults, "
        f"CASE WHEN count(*) FILTER (WHERE {inside}) > 0 THEN round_even(count(*) FILTER (WHERE {inside} AND defaulted = 1) "
        f"/ count(*) FILTER (WHERE {inside}), 4) END AS rate FROM retail_loans WHERE defaulted IS NOT NULL"
    )


DEFAULT_RATE_BY_BAND_SQL = _union(
    [_band_part(f, b + 1, e[b], e[b + 1]) for f, e in P.RETAIL_BANDS.items() for b in range(len(e) - 1)]
)


def run_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.correlation_matrix(Tables(spark, tables_dir).retail_loans, _RN + [spec.LABEL])


def _corr_part(a: str, b: str) -> str:
    xa = f"CASE WHEN NOT isnan({a}::DOUBLE) AND NOT isnan({b}::DOUBLE) THEN {a}::DOUBLE END"
    xb = f"CASE WHEN NOT isnan({a}::DOUBLE) AND NOT isnan({b}::DOUBLE) THEN {b}::DOUBLE END"
    r = "1.0" if a == b else "corr(xa, xb)"
    return (
        f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN count(xa + xb) >= 2 AND var_samp(xa) FILTER (WHERE xb IS NOT NULL) > 0 "
        f"AND var_samp(xb) FILTER (WHERE xa IS NOT NULL) > 0 THEN {r} END AS corr, count(xa + xb) AS n_pairs, "
        f"{'false' if a == b else 'coalesce(abs(corr(xa, xb)) >= 0.8 AND count(xa + xb) >= 2 AND var_samp(xa) FILTER (WHERE xb IS NOT NULL) > 0 AND var_samp(xb) FILTER (WHERE xa IS NOT NULL) > 0, false)'} AS redundant "
        f"FROM (SELECT {xa} AS xa, {xb} AS xb FROM retail_loans)"
    )


_CORR_VARS = _RN + [spec.LABEL]
CORRELATION_MATRIX_SQL = _union([_corr_part(a, b) for a in _CORR_VARS for b in _CORR_VARS])


def run_target_correlation_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.target_correlation_rank(Tables(spark, tables_dir).retail_loans, _RN)


TARGET_CORRELATION_RANK_SQL = (
    "WITH c AS (\n"
    + _union([_corr_part(a, spec.LABEL) for a in _RN])
    + ")\nSELECT x AS feature, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, x) AS INTEGER) AS rank FROM c"
)


def run_validity_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.validity_rule_counts(Tables(spark, tables_dir).retail_loans)


VALIDITY_RULE_COUNTS_SQL = _union(
    [f"SELECT '{c}' AS column_name, '{t}' AS rule_text, count(*) FILTER (WHERE {t}) AS violations FROM retail_loans" for c, t in P.RETAIL_RULES]
)


STATEMENT_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def run_approx_statement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_quantiles(Tables(spark, tables_dir).bank_months, ["credits", "debits", "balance"], STATEMENT_PROBS)


def run_optimal_risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bands of each numeric retail field whose default rates rise or fall steadily."""
    return optimal_risk_bands(clean_retail_rows(Tables(spark, tables_dir).retail_loans), spec.RETAIL_NUMERIC)


def run_feature_redundancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each numeric retail field can be told from the others."""
    return feature_redundancy(clean_retail_rows(Tables(spark, tables_dir).retail_loans), spec.RETAIL_NUMERIC)


APPLICATION_NUMBERS = [
    "age", "employment_length_years", "monthly_income_declared", "loan_amount_requested", "loan_tenure_months",
    "existing_emi_monthly", "existing_loan_count",
]


def run_incremental_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the applications' numbers, merged from sketches per day of submission that are written first.

    This is a first load. To go on with the sketches of earlier jobs, add new applications to ``ProfileStore`` on
    its folder.
    """
    apps = Tables(spark, tables_dir).applications.dropDuplicates(["application_id"])
    store = ProfileStore(spark, new_output_path(spark, "application_profile"))
    store.add("first", apps, utc_date("submitted_at"), APPLICATION_NUMBERS)
    return store.profile()
