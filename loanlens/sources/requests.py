"""Raw JSON scoring requests to typed rows of the 20 coded fields.

Each of the 20 fields is parsed as VARIANT, so its JSON kind (string, number, null,
object...) is known exactly. Spark's reader takes the bare tokens ``NaN`` and
``Infinity`` as numbers, skips other keys and keeps the last of repeated ones.
It also stops at the end of the first value, whatever follows. So a body is read
inside an object and inside an array: only if it is one value do both end well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import spec

_BODY_SCHEMA = f"body struct<{', '.join(f'{f}: variant' for f in spec.CODED_FIELDS)}>, closed int, _unreadable string"
_READING = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable", "allowSingleQuotes": "false"}
_NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?)\s*$"
_NAN_TEXT = r"(?i)^\s*[+-]?nan\s*$"
_INF_TEXT = r"(?i)^\s*\+?inf(inity)?\s*$"
_NEG_INF_TEXT = r"(?i)^\s*-inf(inity)?\s*$"
_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _is_number_kind(kind: Column) -> Column:
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def _numeric_value(x: Column) -> Column:
    """A double from a JSON number or a numeric / nan / inf string; null for anything else."""
    kind = _kind(x)
    text = F.variant_get(x, "$", "string")
    from_text = (
        F.when(text.rlike(_NUMERIC_TEXT), text.try_cast("double"))
        .when(text.rlike(_NAN_TEXT), F.lit(float("nan")))
        .when(text.rlike(_INF_TEXT), F.lit(float("inf")))
        .when(text.rlike(_NEG_INF_TEXT), F.lit(float("-inf")))
    )
    return (
        F.when(_is_number_kind(kind), F.variant_get(x, "$", "double"))
        .when(kind == "STRING", from_text)
    )


def _code_value(x: Column) -> Column:
    text = F.variant_get(x, "$", "string")
    return F.when(_kind(x) == "STRING", text)


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id: body_ok, the 20 typed fields, and
    ``_missing``, per field whether it was absent or JSON null."""
    r = requests.dropDuplicates(["request_id"])
    in_object = F.from_json(F.concat(F.lit('{"body":'), "body", F.lit(',"closed":1}')), _BODY_SCHEMA, _READING)
    in_array = F.from_json(F.concat(F.lit("["), "body", F.lit(",1]")), "array<string>", _READING)
    parsed = r.select("request_id", "received_at", "body", in_object.alias("_v"), F.size(in_array).alias("_values"))
    readable = F.col("_v._unreadable").isNull() & F.col("_v.closed").isNotNull() & (F.col("_values") == 2)
    body_ok = F.coalesce(F.col("body").rlike(r"^\s*\{") & readable, F.lit(False))
    fields, missing = [], []
    for f in spec.CODED_FIELDS:
        x = F.col(f"_v.body.{f}")
        value = _numeric_value(x) if f in spec.NUMERIC_RANGES else _code_value(x)
        fields.append(F.when(body_ok, value).alias(f))
        missing.append(F.when(body_ok, x.isNull() | F.is_variant_null(x)).alias(f))
    return parsed.select(
        "request_id", "received_at", "body", body_ok.alias("body_ok"), *fields, F.struct(*missing).alias("_missing")
    )


def ingest_json_applications(requests: DataFrame) -> DataFrame:
    """Typed request rows; bad_fields lists, in request order, each field that is
    absent, null or of the wrong kind (empty when the body is not an object)."""
    p = parse_requests(requests)
    bad = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in spec.CODED_FIELDS]))
    return p.select(
        "request_id",
        "received_at",
        "body_ok",
        F.when(F.col("body_ok"), bad).otherwise(F.array().cast("array<string>")).alias("bad_fields"),
        *spec.CODED_FIELDS,
    )


def unreadable_requests(requests: DataFrame) -> DataFrame:
    """Requests whose body is no JSON object, with the body as received."""
    return parse_requests(requests).filter(~F.col("body_ok")).select("request_id", "received_at", "body")
