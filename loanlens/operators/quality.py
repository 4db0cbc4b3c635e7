"""Data-quality operators: request validation and quarantine, the clean coded
book, the feature-matrix and scored-table gates, and code decoding.

Every check is an expression or one aggregation pass; bad rows get error codes
instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import spec
from loanlens.functions.columns import count_if, is_missing, is_probability
from loanlens.operators.decisions import DECISIONS, TIERS
from loanlens.operators.profiling import RETAIL_RULES

_INF = float("inf")


def field_errors(missing: dict[str, Column] | None = None) -> Column:
    """array<string> of 'field:rule', one at most per field: numeric fields first
    (missing, type, nan, infinite, range), then code fields (missing, type,
    not_allowed). ``missing`` says per field whether it was absent or null;
    without it (a typed table) a null value counts as missing."""
    errs = []
    for f in spec.NUMERIC_FIELDS:
        x = F.col(f)
        miss = missing[f] if missing else x.isNull()
        lo, hi = spec.NUMERIC_RANGES[f]
        errs.append(
            F.when(miss, F.lit(f"{f}:missing"))
            .when(x.isNull(), F.lit(f"{f}:type"))
            .when(F.isnan(x), F.lit(f"{f}:nan"))
            .when(F.abs(x) == F.lit(_INF), F.lit(f"{f}:infinite"))
            .when((x < lo) | (x > hi), F.lit(f"{f}:range"))
        )
    for f in spec.CODE_FIELDS:
        x = F.col(f)
        miss = missing[f] if missing else x.isNull()
        errs.append(
            F.when(miss, F.lit(f"{f}:missing"))
            .when(x.isNull(), F.lit(f"{f}:type"))
            .when(~x.isin(*spec.CODE_WHITELISTS[f]), F.lit(f"{f}:not_allowed"))
        )
    return F.array_compact(F.array(*errs))


def validate_requests(parsed: DataFrame) -> DataFrame:
    """Parsed requests (``sources.requests.parse_requests``) with is_valid and errors."""
    missing = {f: F.col(f"_missing.{f}") for f in spec.CODED_FIELDS}
    errors = F.when(F.col("body_ok"), field_errors(missing)).otherwise(F.array(F.lit("body:malformed")))
    return parsed.withColumn("errors", errors).withColumn("is_valid", F.size("errors") == 0)


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantine with raw body and errors)."""
    valid = validated.filter("is_valid").select("request_id", "received_at", *spec.CODED_FIELDS)
    quarantine = validated.filter(~F.col("is_valid")).select("request_id", "received_at", "body", "errors")
    return valid, quarantine


def write_split(validated: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write validated requests once, partitioned by verdict, and read back
    (valid typed rows, quarantine with raw body and errors). One pass over the
    bodies serves both outputs, and the written valid side is a clean start for
    scoring plans."""
    cols = ["request_id", "received_at", "body", "errors", *spec.CODED_FIELDS]
    validated.select(*cols, "is_valid").write.partitionBy("is_valid").parquet(path)
    written = read_split(validated.sparkSession, path)
    valid = written.filter(F.col("is_valid")).select("request_id", "received_at", *spec.CODED_FIELDS)
    quarantine = written.filter(~F.col("is_valid")).select("request_id", "received_at", "body", "errors")
    return valid, quarantine


def read_split(spark, path: str) -> DataFrame:
    """Rows written by ``write_split``. The schema is declared, so a table without requests reads back too."""
    fields = [f"{f} {'double' if f in spec.NUMERIC_RANGES else 'string'}" for f in spec.CODED_FIELDS]
    columns = ["request_id long", "received_at timestamp", "body string", "errors array<string>", *fields, "is_valid boolean"]
    return spark.read.schema(", ".join(columns)).parquet(path)


def valid_coded_rows(coded: DataFrame) -> DataFrame:
    """Distinct book records whose 20 fields all pass request validation."""
    return coded.dropDuplicates([spec.CODED_ID]).filter(F.size(field_errors()) == 0)


def clean_coded_rows(coded: DataFrame) -> DataFrame:
    """The training book: copies once, a label, and all 20 fields valid."""
    return valid_coded_rows(coded).filter(F.col(spec.LABEL).isNotNull())


def clean_retail_rows(retail: DataFrame) -> DataFrame:
    """The retail training book: copies once, label 0 or 1, no field missing or against a sanity rule."""
    floating = {f.name for f in retail.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    ok = F.col(spec.LABEL).isin(0, 1)
    for column in (spec.RETAIL_ID, *spec.RETAIL_BOOK.fields):
        ok = ok & ~is_missing(column, column in floating)
    for _, rule in RETAIL_RULES:
        ok = ok & ~F.expr(rule)
    return retail.filter(ok).dropDuplicates([spec.RETAIL_ID])


def _gates(agg: DataFrame, names: list[str]) -> DataFrame:
    rows = [
        F.struct(F.lit(n).alias("gate"), F.col(n).cast("long").alias("violations"), (F.col(n) == 0).alias("passed"))
        for n in names
    ]
    return agg.select(F.inline(F.array(*rows)))


_LEAK_NAMES = (spec.CODED_ID, spec.LABEL)


def feature_matrix_audit(design: DataFrame, label_col: str = spec.LABEL) -> DataFrame:
    """Five gates over design rows (split, label, feature_names, features)."""
    element = design.schema["features"].dataType.elementType
    non_float = 0 if isinstance(element, (T.DoubleType, T.FloatType)) else 1
    bad_cell = F.size(F.filter("features", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(_INF))))
    leaks = F.size(
        F.filter("feature_names", lambda n: F.exists(F.array(*[F.lit(x) for x in _LEAK_NAMES]), lambda x: (n == x) | n.startswith(x)))
    )
    agg = design.agg(
        F.when(F.count_distinct("feature_names") > 1, 1).otherwise(0).alias("same_columns"),
        (F.max(F.size("features")) * F.lit(non_float)).alias("all_numeric"),
        F.sum(bad_cell).alias("finite"),
        count_if(~F.coalesce(F.col(label_col).isin(0, 1), F.lit(False))).alias("labels_binary"),
        F.max(leaks).alias("no_leak_features"),
    ).na.fill(0)
    return _gates(agg, ["same_columns", "all_numeric", "finite", "labels_binary", "no_leak_features"])


def scored_table_audit(source: DataFrame, scored: DataFrame, pd_col: str = "estimated_pd") -> DataFrame:
    """Eight gates over a scored table, each counting offending rows; the row
    count gate compares it with its source in the same pass."""
    tagged = source.select(
        F.lit(1).alias("_in"), F.lit(0).alias("_out"), F.lit(None).cast("double").alias("p"), F.lit(None).cast("double").alias("s"),
        F.lit(None).cast("string").alias("t"), F.lit(None).cast("string").alias("d"),
    ).unionByName(
        scored.select(
            F.lit(0).alias("_in"), F.lit(1).alias("_out"), F.col(pd_col).alias("p"), F.col("risk_score").alias("s"),
            F.col("risk_tier").alias("t"), F.col("decision").alias("d"),
        )
    )
    p, s, t, d = F.col("p"), F.col("s"), F.col("t"), F.col("d")
    out = F.col("_out") == 1
    agree = F.lit(False)
    for tier in TIERS:
        agree = agree | ((t == tier) & (d == DECISIONS[tier]))
    agg = tagged.agg(
        count_if(out & ~is_probability(p)).alias("pd_in_range"),
        count_if(out & ~F.coalesce((s >= 0) & (s <= 100), F.lit(False))).alias("score_in_range"),
        count_if(out & ~F.coalesce(F.abs(s - (F.lit(1.0) - p) * 100) <= 0.01, F.lit(False))).alias("score_formula"),
        count_if(out & ~F.coalesce(t.isin(*TIERS), F.lit(False))).alias("legal_tier"),
        count_if(out & ~F.coalesce(d.isin(*DECISIONS.values()), F.lit(False))).alias("legal_decision"),
        count_if(out & ~F.coalesce(agree, F.lit(False))).alias("tier_decision_agree"),
        count_if(out & (p.isNull() | s.isNull() | t.isNull() | d.isNull())).alias("no_nulls"),
        F.abs(F.sum("_in") - F.sum("_out")).alias("row_count_preserved"),
    )
    return _gates(
        agg,
        ["pd_in_range", "score_in_range", "score_formula", "legal_tier", "legal_decision", "tier_decision_agree", "no_nulls", "row_count_preserved"],
    )


def code_label(field: str, col: Column | None = None) -> Column:
    """Readable label of a code (null for a code outside the dictionary)."""
    labels = spec.CODE_LABELS[field]
    m = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.try_element_at(m, F.col(field) if col is None else col)


def decode_categories(coded: DataFrame) -> DataFrame:
    """The coded book with a ``<field>_label`` beside each of the 13 code fields."""
    cols = [spec.CODED_ID]
    for f in spec.CODED_FIELDS:
        cols.append(F.col(f))
        if f in spec.CODE_LABELS:
            cols.append(code_label(f).alias(f"{f}_label"))
    return coded.select(*cols, spec.LABEL)
