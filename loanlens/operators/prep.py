"""Feature preparation for a labelled book: stratified split, train-only
standardisation and one-hot encoding, and the design matrix.

The fitted preprocessor is a handful of statistics and code vocabularies (model
sized, held on the driver). It is applied as plain column expressions and can be
compiled into a ``SQLTransformer`` so it is saved inside an MLlib pipeline.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.functions.columns import safe_ratio
from loanlens.functions.ranking import exact_rank_by_uniform, uniform_key

SEED = 42
TEST_SHARE = 0.2
# Codes of all fields together, each of which becomes a feature.
MOST_CODES = 10_000


def stratified_split(
    clean: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE, label_col: str = spec.LABEL, id_col: str = spec.CODED_ID
) -> DataFrame:
    """Per class of n rows, exactly round(test_share x n) (half-even) rows go to
    test: those with the smallest seeded hash of their id. Repeatable for a
    seed, independent of partitioning and row order."""
    keyed = clean.withColumn("_u", uniform_key(seed, id_col))
    ranked = exact_rank_by_uniform(keyed, [label_col], "_u", id_col)
    quota = F.bround(F.col("group_size") * F.lit(test_share), 0)
    return ranked.withColumn("split", F.when(F.col("rank") <= quota, "test").otherwise("train")).drop("_u", "rank", "group_size")


def assign_folds(
    train: DataFrame, k: int = 5, seed: int = SEED, label_col: str = spec.LABEL, id_col: str = spec.CODED_ID
) -> DataFrame:
    """Stratified folds 0..k-1: within each class, rows ranked by a seeded hash
    are dealt round-robin, so fold sizes per class differ by at most one."""
    keyed = train.withColumn("_u", uniform_key(seed + 1, id_col))
    ranked = exact_rank_by_uniform(keyed, [label_col], "_u", id_col)
    return ranked.withColumn("cv_fold", F.pmod(F.col("rank") - 1, F.lit(k)).cast("int")).drop("_u", "rank", "group_size")


def split_balance_report(split: DataFrame, label_col: str = spec.LABEL) -> DataFrame:
    y, part = F.col(label_col), F.col("split")
    agg = split.agg(
        F.count(F.lit(1)).alias("full_rows"),
        F.sum(F.when(y == 0, 1).otherwise(0)).alias("full_good"),
        F.sum(F.when(y == 1, 1).otherwise(0)).alias("full_default"),
        *[
            x
            for p in ("train", "test")
            for x in (
                F.sum(F.when(part == p, 1).otherwise(0)).alias(f"{p}_rows"),
                F.sum(F.when((part == p) & (y == 0), 1).otherwise(0)).alias(f"{p}_good"),
                F.sum(F.when((part == p) & (y == 1), 1).otherwise(0)).alias(f"{p}_default"),
            )
        ],
    )
    full_rate = safe_ratio(F.col("full_default"), F.col("full_rows"))
    rows = []
    for p in ("full", "train", "test"):
        rate = safe_ratio(F.col(f"{p}_default"), F.col(f"{p}_rows"))
        rows.append(
            F.struct(
                F.lit(p).alias("part"),
                F.col(f"{p}_rows").cast("long").alias("rows"),
                F.col(f"{p}_good").cast("long").alias("n_good"),
                F.col(f"{p}_default").cast("long").alias("n_default"),
                F.bround(rate, 4).alias("default_rate"),
                F.bround(F.abs(rate - full_rate), 4).alias("rate_gap"),
            )
        )
    return agg.select(F.inline(F.array(*rows)))


@dataclass
class Preprocessor:
    """Train-fitted numeric means and population deviations, and per code field
    the codes seen in train (code-point order)."""

    means: dict[str, float]
    stds: dict[str, float]
    vocab: dict[str, list[str]] = field(default_factory=dict)
    book: spec.BookLayout = spec.CODED_BOOK

    @property
    def numeric_names(self) -> list[str]:
        return list(self.book.numeric_fields)

    @property
    def slot_names(self) -> list[str]:
        return [f"{f}={c}" for f in self.book.code_fields for c in self.vocab.get(f, [])]

    @property
    def feature_names(self) -> list[str]:
        return self.numeric_names + self.slot_names

    @property
    def width(self) -> int:
        return len(self.feature_names)

    def scaled(self) -> list[Column]:
        return [((F.col(f) - F.lit(self.means[f])) / F.lit(self.stds[f])) for f in self.book.numeric_fields]

    def indicators(self) -> list[Column]:
        return [
            F.when(F.col(f) == F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0))
            for f in self.book.code_fields
            for c in self.vocab.get(f, [])
        ]

    def features(self) -> Column:
        return F.array(*self.scaled(), *self.indicators())

    def sql_statement(self, prefix: str = "f") -> str:
        """The same transform as one SQL statement, one column per feature."""
        parts = [f"(`{f}` - {self.means[f]!r}D) / {self.stds[f]!r}D AS {prefix}{i}" for i, f in enumerate(self.book.numeric_fields)]
        i = len(parts)
        for f in self.book.code_fields:
            for c in self.vocab.get(f, []):
                code = c.replace("'", "''")
                parts.append(f"CASE WHEN `{f}` = '{code}' THEN 1.0 ELSE 0.0 END AS {prefix}{i}")
                i += 1
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def sql_transformer(self, prefix: str = "f") -> SQLTransformer:
        return SQLTransformer(statement=self.sql_statement(prefix))

    def column_names(self, prefix: str = "f") -> list[str]:
        return [f"{prefix}{i}" for i in range(self.width)]


def fit_preprocessor(train: DataFrame, book: spec.BookLayout = spec.CODED_BOOK) -> Preprocessor:
    """One aggregate for the numeric statistics and one grouped distinct for the
    vocabularies; both results are model sized."""
    stats = train.agg(
        *[F.avg(f).alias(f"m_{f}") for f in book.numeric_fields], *[F.stddev_pop(f).alias(f"s_{f}") for f in book.numeric_fields]
    ).first()
    means = {f: float(stats[f"m_{f}"]) for f in book.numeric_fields}
    stds = {}
    for f in book.numeric_fields:
        s = stats[f"s_{f}"]
        stds[f] = 1.0 if s is None or s == 0 else float(s)
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("code")) for f in book.code_fields])
    codes = train.select(F.inline(pairs)).filter(F.col("code").isNotNull()).distinct().limit(MOST_CODES + 1).collect()
    if len(codes) > MOST_CODES:
        raise ValueError(f"{', '.join(book.code_fields)} hold over {MOST_CODES} values: free text can't be encoded value by value")
    vocab: dict[str, list[str]] = {f: [] for f in book.code_fields}
    for r in codes:
        vocab[r["field"]].append(r["code"])
    for f in vocab:
        vocab[f].sort(key=lambda s: [ord(ch) for ch in s])
    return Preprocessor(means, stds, vocab, book)


def standardize_report(split_rows: DataFrame, prep: Preprocessor) -> DataFrame:
    """Per numeric field and split: fitted mean and deviation, and the mean and
    population deviation of the scaled values in that split."""
    scaled = split_rows.select("split", *[c.alias(f) for c, f in zip(prep.scaled(), prep.book.numeric_fields)])
    long = scaled.unpivot(["split"], list(prep.book.numeric_fields), "feature", "v")
    g = long.groupBy("feature", "split").agg(F.avg("v").alias("after_mean"), F.stddev_pop("v").alias("after_std"))
    fitted = F.create_map(*[x for f in prep.book.numeric_fields for x in (F.lit(f), F.lit(prep.means[f]))])
    dev = F.create_map(*[x for f in prep.book.numeric_fields for x in (F.lit(f), F.lit(prep.stds[f]))])
    return g.select(
        "feature", "split", fitted[F.col("feature")].alias("fitted_mean"), dev[F.col("feature")].alias("fitted_std"), "after_mean", "after_std"
    )


def one_hot_rows(split_rows: DataFrame, prep: Preprocessor) -> DataFrame:
    names = F.array(*[F.lit(n) for n in prep.slot_names]).cast("array<string>")
    return split_rows.select(prep.book.id_col, "split", names.alias("slot_names"), F.array(*prep.indicators()).cast("array<double>").alias("indicators"))


def design_rows(split_rows: DataFrame, prep: Preprocessor, label_col: str = spec.LABEL) -> DataFrame:
    names = F.array(*[F.lit(n) for n in prep.feature_names])
    return split_rows.select(prep.book.id_col, "split", label_col, names.alias("feature_names"), prep.features().alias("features"))
