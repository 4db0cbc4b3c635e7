"""Watching the models in production: drift of their scores, moves between risk tiers, separation of the classes,
and even treatment of applicant groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import count_if, is_probability, safe_ratio, strip_ws, utc_month
from loanlens.operators.decisions import TIERS, SERVED_POLICY, RiskPolicy, apply_risk_policy

SCORE_COLUMNS = ["score_id", "model_name", "model_version", "record_id", "scored_at", "estimated_pd"]


def all_scores(*logs: DataFrame) -> DataFrame:
    """The rows of several score logs together, whole-row copies once."""
    rows = logs[0].select(SCORE_COLUMNS)
    for log in logs[1:]:
        rows = rows.unionByName(log.select(SCORE_COLUMNS))
    return rows.dropDuplicates()


def score_drift(scores: DataFrame, bins: int = 10, smallest_share: float = 0.0001) -> DataFrame:
    """Per model and UTC month: valid and invalid scores, mean PD, and the population stability index against the
    model's first month with a valid PD.

    The index sums (p - b) x ln(p / b) over equal-width PD bins, p and b being a bin's shares in this and in the
    first month. Shares below ``smallest_share`` are raised to it.
    """
    p = F.col("estimated_pd")
    ok = is_probability(p)
    at_least = [ok if b == 0 else ok & (p >= F.lit(b / bins)) for b in range(bins)]
    in_bin = [at_least[b] & ~at_least[b + 1] if b + 1 < bins else at_least[b] for b in range(bins)]
    months = scores.groupBy("model_name", utc_month("scored_at").alias("month")).agg(
        count_if(ok).alias("n_scores"),
        count_if(~ok).alias("n_invalid"),
        F.avg(F.when(ok, p)).alias("mean_pd"),
        F.array(*[count_if(c) for c in in_bin]).alias("_counts"),
    )
    shares = F.transform("_counts", lambda c: F.greatest(c / F.col("n_scores"), F.lit(smallest_share)))
    months = months.withColumn("_shares", F.when(F.col("n_scores") > 0, shares))
    whole_model = Window.partitionBy("model_name").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    months = months.withColumn("_first", F.first("_shares", ignorenulls=True).over(whole_model))
    terms = F.zip_with("_shares", "_first", lambda now, first: (now - first) * F.ln(now / first))
    psi = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    return months.select("model_name", "month", "n_scores", "n_invalid", "mean_pd", psi.alias("psi"))


def tier_moves(scores: DataFrame, policy: RiskPolicy = SERVED_POLICY) -> DataFrame:
    """First and latest valid score of every record that a model scored more than once, and how its tier moved."""
    score = F.struct("scored_at", "estimated_pd")
    when = F.struct("scored_at", "score_id")
    ends = (
        scores.where(is_probability("estimated_pd"))
        .groupBy("model_name", "record_id")
        .agg(F.count(F.lit(1)).alias("n_scores"), F.min_by(score, when).alias("a"), F.max_by(score, when).alias("b"))
        .where("n_scores > 1")
        .withColumn("first_tier", policy.tier(F.col("a.estimated_pd")))
        .withColumn("latest_tier", policy.tier(F.col("b.estimated_pd")))
    )
    rising = F.array(*[F.lit(t) for t in TIERS])
    step = F.array_position(rising, F.col("latest_tier")) - F.array_position(rising, F.col("first_tier"))
    return ends.select(
        "model_name",
        "record_id",
        "n_scores",
        F.col("a.scored_at").alias("first_at"),
        F.col("b.scored_at").alias("latest_at"),
        F.col("a.estimated_pd").alias("first_pd"),
        F.col("b.estimated_pd").alias("latest_pd"),
        "first_tier",
        "latest_tier",
        F.when(step > 0, "WORSENED").when(step < 0, "IMPROVED").otherwise("UNCHANGED").alias("movement"),
    )


def migration_matrix(moves: DataFrame) -> DataFrame:
    """Records per model and pair of first and latest tier; pairs without records count 0."""
    pairs = [(a, b) for a in TIERS for b in TIERS]
    counts = [count_if((F.col("first_tier") == a) & (F.col("latest_tier") == b)).alias(f"{a}_{b}") for a, b in pairs]
    cells = [
        F.struct(F.lit(a).alias("first_tier"), F.lit(b).alias("latest_tier"), F.col(f"{a}_{b}").alias("records"))
        for a, b in pairs
    ]
    return moves.groupBy("model_name").agg(*counts).select("model_name", F.inline(F.array(*cells)))


def group_treatment(
    labelled: DataFrame, attributes: Sequence[str], label_col: str = "defaulted", policy: RiskPolicy = SERVED_POLICY
) -> DataFrame:
    """Approval and error rates of every group of each attribute, and its approval rate relative to the group that is
    approved most. Codes are compared without outer white space and case; null and blank codes form MISSING."""
    code = [F.upper(strip_ws(a)) for a in attributes]
    groups = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.when(c != "", c).otherwise("MISSING").alias("group_value"))
        for a, c in zip(attributes, code)
    ])
    decided = apply_risk_policy(labelled, policy=policy).select("model_name", "decision", label_col, F.inline(groups))
    bad, good = F.col(label_col) == 1, F.col(label_col) == 0
    approved, rejected = F.col("decision") == "APPROVE", F.col("decision") == "REJECT"
    counts = decided.groupBy("model_name", "attribute", "group_value").agg(
        F.count(F.lit(1)).alias("applicants"),
        count_if(bad).alias("bad"),
        count_if(good).alias("good"),
        count_if(approved).alias("approved"),
        count_if(good & rejected).alias("good_rejected"),
        count_if(bad & approved).alias("bad_approved"),
    )
    rates = counts.select(
        "model_name",
        "attribute",
        "group_value",
        "applicants",
        safe_ratio(F.col("bad"), F.col("applicants")).alias("default_rate"),
        safe_ratio(F.col("approved"), F.col("applicants")).alias("approval_rate"),
        safe_ratio(F.col("good_rejected"), F.col("good")).alias("good_rejected_rate"),
        safe_ratio(F.col("bad_approved"), F.col("bad")).alias("bad_approved_rate"),
    )
    best = F.max("approval_rate").over(Window.partitionBy("model_name", "attribute"))
    return rates.withColumn("approval_ratio", safe_ratio(F.col("approval_rate"), best))


def score_histogram(labelled: DataFrame, label_col: str = "defaulted", bins: int = 20) -> DataFrame:
    """Equal-width histogram of the 0-100 risk scores per model and class, empty bins included."""
    width = 100 / bins
    number = F.least(F.floor(F.col("risk_score") / width) + 1, F.lit(bins)).cast("int")
    counts = apply_risk_policy(labelled).groupBy("model_name", label_col, number.alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    cells = F.array(*[
        F.struct(
            F.lit(y).alias(label_col),
            F.lit(b).alias("bin"),
            F.lit(width * (b - 1)).alias("lower"),
            F.lit(width * b).alias("upper"),
        )
        for y in (0, 1)
        for b in range(1, bins + 1)
    ])
    grid = counts.select("model_name").distinct().select("model_name", F.inline(cells))
    of_class = Window.partitionBy("model_name", label_col)
    return (
        grid.join(counts, ["model_name", label_col, "bin"], "left")
        .withColumn("count", F.coalesce("count", F.lit(0).cast("long")))
        .withColumn("share", safe_ratio(F.col("count"), F.sum("count").over(of_class)))
        .select("model_name", label_col, "bin", "lower", "upper", "count", "share")
    )
