"""Profiling of the labelled loan books: overview, gaps, duplicates, class balance,
distributions, outliers, default rates by band and category, correlations.

Per-column statistics come from one wide aggregate or from a long (column, value)
form with grouped aggregates; exact quartiles use ``exact_quantiles``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import count_if, is_finite, is_missing, safe_ratio
from loanlens.functions.quantiles import exact_quantiles, melt, quantile_columns

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)
_NUMERIC = _INTEGRAL + _FLOATING + (T.DecimalType,)


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, _FLOATING)


def _rows(cols: Sequence[Column]) -> Column:
    return F.inline(F.array(*cols))


def column_role(name: str, dt: T.DataType, id_col: str, label_col: str) -> str:
    if name == id_col:
        return "id"
    if name == label_col:
        return "target"
    return "numeric" if isinstance(dt, _NUMERIC) else "categorical"


def table_overview(df: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Per column: type, role, non-null (and non-NaN) count, distinct count, and
    whether the type suits the role. One aggregation pass."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        present = ~is_missing(c, _is_floating(f.dataType))
        aggs += [count_if(present).alias(f"_n{i}"), F.count_distinct(F.when(present, c)).alias(f"_d{i}")]
    agg = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        role = column_role(f.name, f.dataType, id_col, label_col)
        if role in ("id", "target"):
            ok = isinstance(f.dataType, _INTEGRAL)
        elif role == "numeric":
            ok = isinstance(f.dataType, _NUMERIC)
        else:
            ok = isinstance(f.dataType, T.StringType)
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(role).alias("role"),
                F.col(f"_n{i}").alias("non_null"),
                F.col(f"_d{i}").alias("distinct_count"),
                F.lit(ok).alias("type_matches_role"),
            )
        )
    return agg.select(_rows(rows))


def missing_value_report(df: DataFrame, dataset: str) -> DataFrame:
    """Missing (null, or NaN in floating columns) count and percentage per column."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[count_if(is_missing(F.col(f.name), _is_floating(f.dataType))).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(f.name).alias("column_name"),
            F.col(f"_m{i}").alias("missing"),
            F.bround(F.lit(100.0) * safe_ratio(F.col(f"_m{i}"), F.col("_rows")), 2).alias("missing_pct"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(_rows(rows))


def _row_groups(df: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity; grouping treats null = null
    and NaN = NaN."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_report(df: DataFrame, dataset: str, id_col: str) -> DataFrame:
    """Surplus whole-row copies, surplus ids and distinct ids, from one grouping."""
    g = _row_groups(df)
    return g.agg(
        F.lit(dataset).alias("dataset"),
        F.sum("_copies").cast("long").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        (F.sum(F.when(F.col(id_col).isNotNull(), F.col("_copies"))) - F.count_distinct(id_col)).cast("long").alias("duplicate_ids"),
        F.count_distinct(id_col).alias("distinct_ids"),
    ).select("dataset", F.coalesce("rows", F.lit(0)).alias("rows"), "duplicate_rows",
             F.coalesce("duplicate_ids", F.lit(0)).cast("long").alias("duplicate_ids"), "distinct_ids")


def class_balance(df: DataFrame, dataset: str, label_col: str = "defaulted") -> DataFrame:
    y = F.col(label_col)
    agg = df.agg(
        count_if(y.isNotNull()).alias("labelled"),
        count_if(y == 0).alias("n_good"),
        count_if(y == 1).alias("n_default"),
    )
    rate = safe_ratio(F.col("n_default"), F.col("labelled"))
    return agg.select(
        F.lit(dataset).alias("dataset"),
        "labelled",
        "n_good",
        "n_default",
        F.bround(safe_ratio(F.col("n_good"), F.col("labelled")), 4).alias("good_share"),
        F.bround(rate, 4).alias("default_rate"),
        F.bround(safe_ratio(F.col("n_good"), F.col("n_default")), 2).alias("good_to_bad"),
        F.when(rate > 0.30, "HIGH_DEFAULT_RATE").when(rate < 0.15, "STRONGLY_IMBALANCED").otherwise("MODERATE").alias("verdict"),
    )


def dataset_profile(df: DataFrame, dataset: str, id_col: str, label_col: str = "defaulted") -> DataFrame:
    """One summary row of a book; books are profiled separately and only the
    summaries are unioned, so rows are never pooled."""
    fields = df.schema.fields
    features = [f for f in fields if f.name not in (id_col, label_col)]
    numeric = sum(isinstance(f.dataType, _NUMERIC) for f in features)
    categorical = sum(isinstance(f.dataType, T.StringType) for f in features)
    cells = sum(
        (F.when(is_missing(F.col(f.name), _is_floating(f.dataType)), 1).otherwise(0) for f in fields), F.lit(0)
    )
    g = _row_groups(df.withColumn("_missing", cells))
    y = F.col(label_col)
    agg = g.agg(
        F.sum("_copies").cast("long").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.sum(F.when(y == 1, F.col("_copies")).otherwise(0)).cast("long").alias("n_default"),
        F.sum(F.when(y == 0, F.col("_copies")).otherwise(0)).cast("long").alias("n_good"),
        F.sum(F.col("_missing") * F.col("_copies")).cast("long").alias("missing_cells"),
    )
    return agg.select(
        F.lit(dataset).alias("dataset"),
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.lit(len(fields)).alias("n_columns"),
        F.lit(numeric).alias("numeric_features"),
        F.lit(categorical).alias("categorical_features"),
        F.coalesce("n_default", F.lit(0).cast("long")).alias("n_default"),
        F.coalesce("n_good", F.lit(0).cast("long")).alias("n_good"),
        F.bround(safe_ratio(F.col("n_default"), F.col("n_default") + F.col("n_good")), 4).alias("default_rate"),
        F.coalesce("missing_cells", F.lit(0).cast("long")).alias("missing_cells"),
        F.coalesce("duplicate_rows", F.lit(0).cast("long")).alias("duplicate_rows"),
    )


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, mean, sample sd, min, quartiles, max, IQR and sample-size-adjusted skewness."""
    long = melt(df, cols).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    n = F.count("value")
    g1 = F.skewness("value")
    moments = long.groupBy("column_name").agg(
        n.alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        g1.alias("_g1"),
    )
    quarts = quantile_columns(long, ["column_name"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    nn = F.col("n").cast("double")
    adjust = F.sqrt(nn * (nn - 1)) / (nn - 2)
    skew = F.when(F.col("n") < 3, F.lit(None).cast("double")).when(F.col("min") == F.col("max"), F.lit(0.0)).otherwise(F.col("_g1") * adjust)
    names = F.array(*[F.lit(c) for c in cols])
    return (
        df.sparkSession.range(1).select(F.explode(names).alias("column_name"))
        .join(moments, "column_name", "left")
        .join(quarts, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("n", F.lit(0).cast("long")).alias("n"),
            "mean",
            F.when(F.col("n") >= 2, F.col("std")).alias("std"),
            "min",
            "q1",
            "median",
            "q3",
            "max",
            (F.col("q3") - F.col("q1")).alias("iqr"),
            skew.alias("skewness"),
        )
    )


def category_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per code column and distinct non-null value: count, share, cardinality, rank."""
    long = df.unpivot([], list(cols), "column_name", "value").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    per_col = Window.partitionBy("column_name")
    rank = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value"))
    return counts.select(
        "column_name",
        "value",
        "count",
        F.bround(F.col("count") / F.sum("count").over(per_col), 4).alias("share"),
        F.count(F.lit(1)).over(per_col).cast("long").alias("cardinality"),
        F.row_number().over(rank).cast("int").alias("freq_rank"),
    )


def default_rate_by_category(df: DataFrame, cols: Sequence[str], label_col: str = "defaulted") -> DataFrame:
    long = (
        df.filter(F.col(label_col).isNotNull())
        .unpivot([label_col], list(cols), "column_name", "value")
        .filter(F.col("value").isNotNull())
    )
    g = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("applicants"), count_if(F.col(label_col) == 1).alias("defaults")
    )
    return g.select("*", F.bround(F.col("defaults") / F.col("applicants"), 4).alias("rate"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 15) -> DataFrame:
    """Equal-width bins from min to max per column; the last bin includes max;
    empty bins are listed. A constant column spans min - 0.5 to max + 0.5."""
    long = melt(df, cols).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    bounds = long.groupBy("column_name").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    bounds = bounds.select(
        "column_name",
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    raw_bin = F.floor((F.col("value") - F.col("_lo")) * F.lit(bins) / (F.col("_hi") - F.col("_lo"))) + 1
    counted = (
        long.join(F.broadcast(bounds), "column_name")  # one row per column
        .select("column_name", F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)).cast("int").alias("bin"))
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    grid = bounds.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).select(
        "column_name",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_lo") + F.col("bin") * width).alias("upper"),
    )
    return grid.join(counted, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce("count", F.lit(0).cast("long")).alias("count")
    )


def density_by_class(df: DataFrame, cols: Sequence[str], label_col: str = "defaulted", points: int = 200) -> DataFrame:
    """Gaussian kernel density per column and class on an evenly spaced grid.

    Values collapse to distinct (value, count) first; each distinct value then
    contributes to every grid point inside one pipelined aggregate.
    """
    long = melt(df.filter(F.col(label_col).isNotNull()), cols, keep=[label_col]).filter(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    keys = ["column_name", label_col]
    distinct = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_c"))
    stats = distinct.groupBy(*keys).agg(
        F.sum("_c").alias("_n"),
        F.count(F.lit(1)).alias("_k"),
        F.min("value").alias("_mn"),
        F.max("value").alias("_mx"),
        (F.sum(F.col("_c") * F.col("value"))).alias("_s1"),
        (F.sum(F.col("_c") * F.col("value") * F.col("value"))).alias("_s2"),
    ).filter(F.col("_k") >= 2)
    # Sample deviation from the exact long-form values (not the distinct sums) keeps precision.
    sd = long.groupBy(*keys).agg(F.stddev_samp("value").alias("_sd"))
    stats = stats.join(sd, keys).select(
        *keys, "_n", "_mn", "_mx", (F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_h")
    )
    stats = stats.select(
        *keys, "_n", "_h", (F.col("_mn") - 3 * F.col("_h")).alias("_start"), (F.col("_mx") + 3 * F.col("_h")).alias("_stop")
    )
    step = (F.col("_stop") - F.col("_start")) / F.lit(points - 1)
    grid = stats.select(*keys, "_n", "_h", "_start", "_stop", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    grid = grid.select(
        *keys,
        "_n",
        "_h",
        "grid_index",
        F.when(F.col("grid_index") == points - 1, F.col("_stop")).otherwise(F.col("_start") + F.col("grid_index") * step).alias("x"),
    )
    z = (F.col("x") - F.col("value")) / F.col("_h")
    kernel = F.col("_c") * F.exp(-(z * z) / 2)
    return (
        distinct.join(F.broadcast(grid), keys)  # one row per column, class and grid point
        .groupBy(*keys, "grid_index", "x", "_n", "_h")
        .agg(F.sum(kernel).alias("_k"))
        .select(
            "column_name",
            F.col(label_col).cast("int").alias(label_col),
            F.col("grid_index").cast("int").alias("grid_index"),
            "x",
            (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
        )
    )


def box_stats(df: DataFrame, cols: Sequence[str], label_col: str = "defaulted") -> DataFrame:
    long = melt(df.filter(F.col(label_col).isNotNull()), cols, keep=[label_col]).filter(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    keys = ["column_name", label_col]
    q = quantile_columns(long, keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumn(
        "iqr", F.col("q3") - F.col("q1")
    )
    lo, hi = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    v = F.col("value")
    # The quartiles are one row per column and class.
    agg = long.join(F.broadcast(q), keys).groupBy(*keys, "q1", "median", "q3", "iqr").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        count_if((v < lo) | (v > hi)).alias("n_outliers"),
    )
    return agg.select(
        "column_name",
        F.col(label_col).cast("int").alias(label_col),
        "n",
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_whisker",
        "upper_whisker",
        "n_outliers",
    )


def flag_iqr_outliers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The input rows, all kept, with ``<col>_outlier`` flags (strictly beyond
    the 1.5 x IQR fences; null and NaN are not flagged)."""
    long = melt(df, cols)
    # The fences are 2 numbers per column: small enough to inline as literals.
    fences = {r["column_name"]: (r["q1"], r["q3"]) for r in quantile_columns(long, ["column_name"], "value", {"q1": 0.25, "q3": 0.75}).collect()}
    flags = []
    for c in cols:
        q1, q3 = fences.get(c, (None, None))
        x = F.col(c).cast("double")
        if q1 is None:
            flags.append(F.lit(False).alias(f"{c}_outlier"))
            continue
        iqr = q3 - q1
        beyond = ~F.isnan(x) & ((x < F.lit(q1 - 1.5 * iqr)) | (x > F.lit(q3 + 1.5 * iqr)))
        flags.append(F.coalesce(beyond, F.lit(False)).alias(f"{c}_outlier"))
    return df.select(*df.columns, *flags)


def iqr_outliers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    long = melt(df, cols).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    q = quantile_columns(long, ["column_name"], "value", {"q1": 0.25, "q3": 0.75}).withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("lower_fence", F.col("q1") - 1.5 * F.col("iqr")).withColumn("upper_fence", F.col("q3") + 1.5 * F.col("iqr"))
    v = F.col("value")
    g = long.join(F.broadcast(q), "column_name").groupBy("column_name", "q1", "q3", "iqr", "lower_fence", "upper_fence").agg(
        count_if(v < F.col("lower_fence")).alias("n_below"),
        count_if(v > F.col("upper_fence")).alias("n_above"),
        F.count(F.lit(1)).alias("_n"),
    )
    return g.select(
        "column_name", "q1", "q3", "iqr", "lower_fence", "upper_fence", "n_below", "n_above",
        (F.col("n_below") + F.col("n_above")).alias("n_outliers"),
        F.bround(F.lit(100.0) * ((F.col("n_below") + F.col("n_above")) / F.col("_n")), 2).alias("outlier_pct"),
    )


def numeric_profile(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Per column: the measures of ``numeric_summary``, outliers beyond the 1.5 x IQR fences, and the counts of
    equal-width bins from min to max. Null, NaN and infinite values are ignored; a column without values has counts 0
    and nulls."""
    finite = df.select(*[F.when(is_finite(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in cols])
    summary = numeric_summary(finite, cols).withColumns({
        "lower_fence": F.col("q1") - 1.5 * F.col("iqr"),
        "upper_fence": F.col("q3") + 1.5 * F.col("iqr"),
    })
    values = melt(finite, cols).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    v, c = F.col("value"), F.col("c")
    flat = F.col("min") == F.col("max")
    start, width = F.when(flat, F.col("min") - 0.5).otherwise(F.col("min")), F.when(flat, 1.0).otherwise(F.col("max") - F.col("min"))
    number = F.least(F.floor((v - start) * bins / width), F.lit(bins - 1))
    placed = values.join(F.broadcast(summary), "column_name").select(  # one row per column
        "column_name", "c", number.alias("bin"), ((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("out")
    )
    counts = placed.groupBy("column_name").agg(
        F.sum(F.when(F.col("out"), c).otherwise(0)).alias("n_outliers"),
        F.array(*[F.sum(F.when(F.col("bin") == b, c).otherwise(0)) for b in range(bins)]).alias("bin_counts"),
    )
    return summary.join(counts, "column_name", "left").withColumn("n_outliers", F.coalesce("n_outliers", F.lit(0).cast("long")))


def class_feature_comparison(df: DataFrame, cols: Sequence[str], label_col: str = "defaulted") -> DataFrame:
    long = melt(df.filter(F.col(label_col).isNotNull()), cols, keep=[label_col]).filter(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    y = F.col(label_col)
    means = long.groupBy("column_name").agg(
        F.bround(F.avg(F.when(y == 0, F.col("value"))), 2).alias("mean_good"),
        F.bround(F.avg(F.when(y == 1, F.col("value"))), 2).alias("mean_default"),
    )
    med = exact_quantiles(long, ["column_name", label_col], "value", [0.5])
    meds = med.groupBy("column_name").agg(
        F.max(F.when(F.col(label_col) == 0, F.col("quantile"))).alias("median_good"),
        F.max(F.when(F.col(label_col) == 1, F.col("quantile"))).alias("median_default"),
    )
    diff = F.bround((F.col("mean_default") - F.col("mean_good")) / F.abs(F.col("mean_good")) * 100, 1)
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    return names.join(means, "column_name", "left").join(meds, "column_name", "left").select(
        "column_name", "mean_good", "mean_default", "median_good", "median_default",
        F.when(F.col("mean_good") != 0, diff).alias("diff_pct"),
    )


# Right-closed band edges per retail feature.
RETAIL_BANDS: dict[str, list[str]] = {
    "credit_score": ["599", "650", "720", "850"],
    "debt_to_income_ratio": ["0", "0.25", "0.35", "1"],
    "credit_utilization_pct": ["0", "40", "70", "100"],
    "monthly_income": ["0", "50000", "90000", "200000"],
}


def default_rate_by_band(df: DataFrame, bands: dict[str, list[str]] = RETAIL_BANDS, label_col: str = "defaulted") -> DataFrame:
    """Applicants, defaults and rate per right-closed band (low, high]; empty bands
    kept. All bands come from one pass of conditional counts."""
    labelled = df.filter(F.col(label_col).isNotNull())
    aggs, rows = [], []
    y = F.col(label_col) == 1
    for feature, edges in bands.items():
        x = F.col(feature).cast("double")
        for b in range(len(edges) - 1):
            lo, hi = float(edges[b]), float(edges[b + 1])
            inside = (x > lo) & (x <= hi)
            key = f"_{feature}_{b}"
            aggs += [count_if(inside).alias(key + "_n"), count_if(inside & y).alias(key + "_d")]
            rows.append(
                F.struct(
                    F.lit(feature).alias("feature"),
                    F.lit(b + 1).alias("band_order"),
                    F.lit(f"({edges[b]}, {edges[b + 1]}]").alias("band"),
                    F.col(key + "_n").alias("applicants"),
                    F.col(key + "_d").alias("defaults"),
                    F.bround(safe_ratio(F.col(key + "_d"), F.col(key + "_n")), 4).alias("rate"),
                )
            )
    return labelled.agg(*aggs).select(_rows(rows))


# Pairs of columns whose correlations one row of intermediate values serves.
PAIRS_AT_ONCE = 15


def pair_correlations(df: DataFrame, cols: Sequence[str], pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Pearson correlation r of the named pairs of columns (positions i, j) over pairwise-complete rows; null with
    fewer than two such rows or zero variance on them.

    A row emits its value pairs ``PAIRS_AT_ONCE`` at a time, so it is repeated a few times only and the size of the
    generated code does not follow the number of columns.
    """
    x = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in cols]
    none = F.lit(None).cast("double")
    emitted = []
    for start in range(0, len(pairs), PAIRS_AT_ONCE):
        values = [(x[i], x[j]) for i, j in pairs[start : start + PAIRS_AT_ONCE]]
        values += [(none, none)] * (PAIRS_AT_ONCE - len(values))
        emitted.append(F.struct(F.lit(start).alias("start"), *[v.alias(f"{side}{k}") for k, both in enumerate(values) for side, v in zip("ab", both)]))
    long = df.select(F.inline(F.array(*emitted)))
    stats = []
    for k in range(PAIRS_AT_ONCE):
        both = F.col(f"a{k}").isNotNull() & F.col(f"b{k}").isNotNull()
        a, b = F.when(both, F.col(f"a{k}")), F.when(both, F.col(f"b{k}"))
        stats += [count_if(both).alias(f"n{k}"), F.corr(a, b).alias(f"r{k}"), F.var_samp(a).alias(f"va{k}"), F.var_samp(b).alias(f"vb{k}")]
    found = []
    for k in range(PAIRS_AT_ONCE):
        defined = (F.col(f"n{k}") >= 2) & (F.col(f"va{k}") > 0) & (F.col(f"vb{k}") > 0)
        found.append(F.struct((F.col("start") + k).alias("pair"), F.col(f"n{k}").alias("n_pairs"), F.when(defined, F.col(f"r{k}")).alias("r")))
    named = F.get(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in pairs]), F.col("pair"))
    rows = long.groupBy("start").agg(*stats).select(F.inline(F.array(*found))).where(F.col("pair") < len(pairs))
    return rows.select(named["i"].alias("i"), named["j"].alias("j"), "n_pairs", "r")


def correlation_matrix(df: DataFrame, cols: Sequence[str], redundancy: float = 0.80) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, from one computation per unordered pair."""
    cols = list(cols)
    stats = pair_correlations(df, cols, [(i, j) for i in range(len(cols)) for j in range(i, len(cols))])
    diag = F.col("i") == F.col("j")
    r = F.when(diag & F.col("r").isNotNull(), F.lit(1.0)).otherwise(F.col("r"))
    redundant = F.when(diag, F.lit(False)).otherwise(F.coalesce(F.abs(r) >= redundancy, F.lit(False)))
    names = F.array(*[F.lit(c) for c in cols])
    mirrored = stats.select(
        F.explode(
            F.when(diag, F.array(F.struct(F.col("i").alias("p"), F.col("j").alias("q"))))
            .otherwise(F.array(F.struct(F.col("i").alias("p"), F.col("j").alias("q")), F.struct(F.col("j").alias("p"), F.col("i").alias("q"))))
        ).alias("_pq"),
        r.alias("corr"),
        "n_pairs",
        redundant.alias("redundant"),
    )
    return mirrored.select(
        F.element_at(names, F.col("_pq.p") + 1).alias("x"),
        F.element_at(names, F.col("_pq.q") + 1).alias("y"),
        "corr",
        "n_pairs",
        "redundant",
    )


def target_correlation_rank(df: DataFrame, cols: Sequence[str], label_col: str = "defaulted") -> DataFrame:
    cols = list(cols)
    pairs = pair_correlations(df, [*cols, label_col], [(i, len(cols)) for i in range(len(cols))])
    pairs = pairs.select(F.element_at(F.array(*[F.lit(c) for c in cols]), F.col("i") + 1).alias("feature"), F.col("r").alias("corr"))
    order = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("feature"))
    return pairs.select("feature", "corr", F.row_number().over(order).cast("int").alias("rank"))


# Sanity rules of the retail book: (column, rule text, predicate builder).
RETAIL_RULES: list[tuple[str, str]] = [
    ("age", "age < 0"),
    ("age", "age > 120"),
    ("monthly_income", "monthly_income < 0"),
    ("loan_amount", "loan_amount < 0"),
    ("loan_term_months", "loan_term_months <= 0"),
    ("existing_emi", "existing_emi < 0"),
    ("credit_score", "credit_score < 0"),
    ("credit_utilization_pct", "credit_utilization_pct < 0"),
    ("late_payment_count", "late_payment_count < 0"),
    ("previous_defaults", "previous_defaults < 0"),
    ("employment_years", "employment_years < 0"),
    ("monthly_expenses", "monthly_expenses < 0"),
    ("average_bank_balance", "average_bank_balance < 0"),
    ("debt_to_income_ratio", "debt_to_income_ratio < 0"),
]


def validity_rule_counts(df: DataFrame, rules: Sequence[tuple[str, str]] = RETAIL_RULES) -> DataFrame:
    """Rows meeting each rule (a SQL predicate over one column), one pass."""
    agg = df.agg(*[count_if(F.expr(text)).alias(f"_v{i}") for i, (_, text) in enumerate(rules)])
    rows = [
        F.struct(F.lit(col).alias("column_name"), F.lit(text).alias("rule_text"), F.col(f"_v{i}").alias("violations"))
        for i, (col, text) in enumerate(rules)
    ]
    return agg.select(_rows(rows))


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (actual values, rank error about n / accuracy) and
    exact non-null counts per measure, from one mergeable-sketch aggregate."""
    long = melt(df, cols, name="measure").filter(F.col("value").isNotNull() & ~F.isnan("value"))
    g = long.groupBy("measure").agg(
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("_q"), F.count(F.lit(1)).alias("n")
    )
    return g.select(
        "measure",
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))),
        "n",
    ).select("measure", "p", "value", "n")
