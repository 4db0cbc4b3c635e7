"""Risk policy, score sets and decision reports.

A probability of default (PD) becomes a 0-100 risk score, a tier and a decision.
Reports summarise decisions and tiers per model in one aggregation pass each;
per-tier rows come from conditional aggregates, so empty tiers need no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import count_if, is_probability, pct

TIERS = ["LOW", "MEDIUM", "HIGH"]
DECISIONS = {"LOW": "APPROVE", "MEDIUM": "MANUAL REVIEW", "HIGH": "REJECT"}


@dataclass(frozen=True)
class RiskPolicy:
    """Two PD cut-offs. ``inclusive`` uses <= in place of <; ``round_digits``
    rounds the PD (half-even) before comparing."""

    low_cutoff: float = 0.20
    medium_cutoff: float = 0.45
    inclusive: bool = False
    round_digits: int | None = None

    def tier(self, pd_col: Column) -> Column:
        p = F.bround(pd_col, self.round_digits) if self.round_digits is not None else pd_col
        if self.inclusive:
            low, med = p <= F.lit(self.low_cutoff), p <= F.lit(self.medium_cutoff)
        else:
            low, med = p < F.lit(self.low_cutoff), p < F.lit(self.medium_cutoff)
        return F.when(low, "LOW").when(med, "MEDIUM").otherwise("HIGH")


SERVED_POLICY = RiskPolicy()

# The three tier rules found in the source: the served one, a rounded inclusive
# one, and a stricter pair of cut-offs.
POLICY_VARIANTS: dict[str, RiskPolicy] = {
    "served": SERVED_POLICY,
    "rounded": RiskPolicy(0.20, 0.45, inclusive=True, round_digits=4),
    "strict": RiskPolicy(0.15, 0.40),
}


def risk_score(pd_col: Column, digits: int = 4) -> Column:
    return F.bround((F.lit(1.0) - pd_col) * F.lit(100.0), digits)


def decision_of(tier: Column) -> Column:
    out = F.lit(None).cast("string")
    for t in reversed(TIERS):
        out = F.when(tier == t, DECISIONS[t]).otherwise(out)
    return out


def apply_risk_policy(
    df: DataFrame, pd_col: str = "estimated_pd", policy: RiskPolicy = SERVED_POLICY, score_digits: int = 4
) -> DataFrame:
    """Append risk_score, risk_tier, decision and error (INVALID_PD for a PD that
    is null, NaN, infinite or outside [0, 1]; then the other three are null)."""
    p = F.col(pd_col)
    ok = is_probability(p)
    tier = F.when(ok, policy.tier(p))
    return df.select(
        "*",
        F.when(ok, risk_score(p, score_digits)).alias("risk_score"),
        tier.alias("risk_tier"),
        F.when(ok, decision_of(policy.tier(p))).alias("decision"),
        F.when(~ok, F.lit("INVALID_PD")).alias("error"),
    )


def latest_scores(score_log: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """The scored set: one row per (model_name, record_id), the latest scored_at,
    ties to the larger score_id; then rows without a valid PD are dropped.

    A grouped ``max_by`` (map-side partial aggregation), not a window, so a model
    or record with many rows never lands whole in one task.
    """
    cols = score_log.columns
    latest = (
        score_log.groupBy("model_name", "record_id")
        .agg(F.max_by(F.struct(*cols), F.struct("scored_at", "score_id")).alias("_r"))
        .select("_r.*")
    )
    return latest if keep_invalid else latest.filter(is_probability("estimated_pd"))


def labelled_scores(
    scored: DataFrame, coded: DataFrame, label_col: str = "defaulted", attributes: Sequence[str] = ()
) -> DataFrame:
    """The labelled set: the scored set joined to the book's label, and to ``attributes`` of the book where named, by
    record_id; records without a label are dropped. Book copies collapse by record_id first."""
    labels = (
        coded.groupBy("record_id")
        .agg(*[F.max(c).alias(c) for c in (label_col, *attributes)])
        .filter(F.col(label_col).isNotNull())
    )
    return scored.join(labels, "record_id")


def decision_distribution(scored: DataFrame, policy: RiskPolicy = SERVED_POLICY) -> DataFrame:
    with_decision = apply_risk_policy(scored, policy=policy)
    counts = with_decision.groupBy("model_name", "decision").agg(F.count(F.lit(1)).alias("count"))
    totals = with_decision.groupBy("model_name").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.join(totals, "model_name").select(
        "model_name", "decision", "count", F.bround(F.col("count") / F.col("_rows"), 4).alias("share")
    )


def decision_audit(labelled: DataFrame, label_col: str = "defaulted", policy: RiskPolicy = SERVED_POLICY) -> DataFrame:
    scored = apply_risk_policy(labelled, policy=policy)
    agg = scored.groupBy("model_name", "decision").agg(
        F.count(F.lit(1)).alias("applicants"),
        count_if(F.col(label_col) == 1).alias("defaults"),
        F.avg("risk_score").alias("_score"),
        F.avg("estimated_pd").alias("_pd"),
    )
    order = Window.partitionBy("model_name").orderBy("_pd", "decision")
    return agg.select(
        "model_name",
        "decision",
        "applicants",
        "defaults",
        F.bround(F.col("defaults") / F.col("applicants"), 4).alias("default_rate"),
        F.bround("_score", 2).alias("mean_score"),
        F.bround("_pd", 4).alias("mean_pd"),
        F.row_number().over(order).cast("int").alias("pd_order"),
    )


def portfolio_segmentation(
    labelled: DataFrame, label_col: str = "defaulted", policy: RiskPolicy = SERVED_POLICY
) -> DataFrame:
    """Three rows per model (LOW, MEDIUM, HIGH); an empty tier has zeros."""
    scored = apply_risk_policy(labelled, policy=policy)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for t in TIERS:
        in_t = F.col("risk_tier") == t
        aggs += [
            count_if(in_t).alias(f"{t}_n"),
            count_if(in_t & (F.col(label_col) == 1)).alias(f"{t}_d"),
            F.min(F.when(in_t, F.col("estimated_pd"))).alias(f"{t}_pmin"),
            F.max(F.when(in_t, F.col("estimated_pd"))).alias(f"{t}_pmax"),
            F.min(F.when(in_t, F.col("risk_score"))).alias(f"{t}_smin"),
            F.max(F.when(in_t, F.col("risk_score"))).alias(f"{t}_smax"),
            F.avg(F.when(in_t, F.col("estimated_pd"))).alias(f"{t}_pavg"),
            F.avg(F.when(in_t, F.col("risk_score"))).alias(f"{t}_savg"),
        ]
    per_model = scored.groupBy("model_name").agg(*aggs)
    zero = F.lit(0.0)
    rows = [
        F.struct(
            F.lit(t).alias("risk_tier"),
            F.col(f"{t}_n").alias("count"),
            F.coalesce(pct(F.col(f"{t}_n"), F.col("_rows")), zero).alias("share_pct"),
            F.coalesce(F.col(f"{t}_pmin"), zero).alias("pd_min"),
            F.coalesce(F.col(f"{t}_pmax"), zero).alias("pd_max"),
            F.coalesce(F.col(f"{t}_smin"), zero).alias("score_min"),
            F.coalesce(F.col(f"{t}_smax"), zero).alias("score_max"),
            F.coalesce(pct(F.col(f"{t}_d"), F.col(f"{t}_n")), zero).alias("observed_default_pct"),
            F.coalesce(F.bround(F.col(f"{t}_pavg") * 100, 2), zero).alias("mean_pd_pct"),
            F.coalesce(F.bround(F.col(f"{t}_savg"), 2), zero).alias("mean_score"),
        )
        for t in TIERS
    ]
    return per_model.select("model_name", F.inline(F.array(*rows)))


def policy_variant_comparison(scored: DataFrame, variants: dict[str, RiskPolicy] = POLICY_VARIANTS) -> DataFrame:
    """Tier counts per model under each variant, and how many rows change tier
    relative to the served rule. One aggregation pass over the scored set."""
    p = F.col("estimated_pd")
    served = SERVED_POLICY.tier(p)
    aggs = []
    for name, policy in variants.items():
        tier = policy.tier(p)
        aggs.append(count_if(tier != served).alias(f"{name}__changed"))
        aggs += [count_if(tier == t).alias(f"{name}__{t}") for t in TIERS]
    per_model = scored.groupBy("model_name").agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("variant"),
            F.lit(t).alias("risk_tier"),
            F.col(f"{name}__{t}").alias("count"),
            F.col(f"{name}__changed").alias("changed"),
        )
        for name in variants
        for t in TIERS
    ]
    return per_model.select("model_name", F.inline(F.array(*rows)))


def exemplar_applicants(labelled: DataFrame, label_col: str = "defaulted") -> DataFrame:
    """Per model: highest PD, lowest PD and PD closest to 0.50 (ties to the
    smallest record_id), found with grouped max_by/min_by in one pass."""
    scored = apply_risk_policy(labelled)
    row = F.struct(
        "record_id",
        "estimated_pd",
        "risk_score",
        "risk_tier",
        F.when(F.col("estimated_pd") > 0.5, 1).otherwise(0).alias("predicted"),
        F.col(label_col).cast("int").alias("actual"),
    )
    p, rid = F.col("estimated_pd"), F.col("record_id")
    per_model = scored.groupBy("model_name").agg(
        F.max_by(row, F.struct(p, -rid)).alias("highest"),
        F.min_by(row, F.struct(p, rid)).alias("lowest"),
        F.min_by(row, F.struct(F.abs(p - 0.5), rid)).alias("closest_to_half"),
    )
    kinds = ["highest", "lowest", "closest_to_half"]
    return per_model.select(
        "model_name",
        F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("r")) for k in kinds])),
    ).select("model_name", "kind", "r.*")
