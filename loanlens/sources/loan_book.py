"""The labelled coded loan book: declared schema, header check, typed write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanlens import spec


def coded_book_schema() -> T.StructType:
    fields = [T.StructField(spec.CODED_ID, T.LongType())]
    for f in spec.CODED_FIELDS:
        fields.append(T.StructField(f, T.DoubleType() if f in spec.NUMERIC_RANGES else T.StringType()))
    fields.append(T.StructField(spec.LABEL, T.IntegerType()))
    return T.StructType(fields)


class MissingColumnsError(ValueError):
    """The source lacks columns the declared schema needs."""


def load_loan_table(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a loan book with its declared schema, refusing a source that lacks an
    expected column. Rows are kept exactly (copies, nulls, NaN, raw text); extra
    source columns are dropped. Only the file footer or header is read to check."""
    schema = schema or coded_book_schema()
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        reader = spark.read.option("header", True).schema(schema).option("enforceSchema", False)
        present = set(header)
    else:
        present = set(spark.read.format(fmt).load(path).columns)
        reader = spark.read.schema(schema)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{path} lacks expected columns: {', '.join(missing)}")
    df = reader.format(fmt).load(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_typed_table(df: DataFrame, path: str) -> str:
    """Write a typed book as Parquet (a new path, never overwriting)."""
    df.write.mode("errorifexists").parquet(path)
    return path
