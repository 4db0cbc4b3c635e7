"""What loans earn and lose: cut-offs with the highest profit, and expected credit loss."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.functions.columns import count_if, is_finite, safe_ratio
from loanlens.functions.ranking import running_totals
from loanlens.operators.decisions import SERVED_POLICY, TIERS, RiskPolicy
from loanlens.operators.underwriting import ANNUAL_RATE_PCT, level_instalment

LOSS_GIVEN_DEFAULT = 0.45
MAX_DEFAULT_RATE = 0.15
LOAN_TERMS = ["credit_amount", "duration_in_months"]


def has_loan_terms() -> Column:
    """Whether amount and duration are numbers within their ranges."""
    return reduce(lambda a, b: a & b, [is_finite(f) & F.col(f).between(*spec.NUMERIC_RANGES[f]) for f in LOAN_TERMS])


def approval_profit(annual_rate_pct: float = ANNUAL_RATE_PCT, loss_given_default: float = LOSS_GIVEN_DEFAULT) -> Column:
    """What a loan brings if approved: all instalments less the amount, or the part of the amount that a default loses."""
    amount, months = F.col("credit_amount"), F.col("duration_in_months")
    earned = months * level_instalment(amount, months, annual_rate_pct) - amount
    return F.when(F.col("defaulted") == 1, -loss_given_default * amount).otherwise(earned)


def profitable_cutoffs(
    labelled: DataFrame,
    annual_rate_pct: float = ANNUAL_RATE_PCT,
    loss_given_default: float = LOSS_GIVEN_DEFAULT,
    max_default_rate: float = MAX_DEFAULT_RATE,
    served: RiskPolicy = SERVED_POLICY,
) -> DataFrame:
    """Per model, the cut-offs between approval, review and rejection that earn the most.

    ``labelled`` carries amount and duration. ``medium_cutoff`` has the highest profit of all loans below it.
    ``low_cutoff`` has the highest among those up to it whose approved loans keep to ``max_default_rate``. The
    smaller cut-off wins a tie. Loans are first added up per distinct PD, and running totals give every candidate.
    """
    loans = labelled.where(has_loan_terms()).withColumn("profit", approval_profit(annual_rate_pct, loss_given_default))
    loans = loans.withColumn("defaults", (F.col("defaulted") == 1).cast("long")).withColumn("served", served.tier(F.col("estimated_pd")) == "LOW")
    sums = [F.count(F.lit(1)).alias("loans"), F.sum("defaults").alias("defaults"), F.sum("profit").alias("profit")]
    per_pd = loans.groupBy("model_name", F.col("estimated_pd").alias("cutoff")).agg(*sums)
    # A cut-off of one is a candidate even if no PD is that high.
    none = F.lit(0).cast("long")
    ends = per_pd.select("model_name").distinct().select("model_name", F.lit(1.0).alias("cutoff"), none.alias("loans"), none.alias("defaults"), F.lit(0.0).alias("profit"))
    per_pd = per_pd.unionByName(ends).groupBy("model_name", "cutoff").agg(*[F.sum(c).alias(c) for c in ("loans", "defaults", "profit")])
    totals = running_totals(per_pd, ["model_name"], "cutoff", ["loans", "defaults", "profit"], descending=False)
    below = totals.select("model_name", "cutoff", *[(F.col(f"cum_{c}") - F.col(c)).alias(c) for c in ("loans", "defaults")], _profit_below().alias("profit"))
    best = F.struct("cutoff", "loans", "defaults", "profit")
    order = F.struct("profit", -F.col("cutoff"))
    medium = below.groupBy("model_name").agg(F.max_by(best, order).alias("medium"))
    allowed = (F.col("loans") == 0) | (safe_ratio(F.col("defaults"), F.col("loans")) <= max_default_rate)
    low = below.join(medium, "model_name").where((F.col("cutoff") <= F.col("medium.cutoff")) & allowed)
    chosen = low.groupBy("model_name").agg(F.max_by(best, order).alias("low"), F.first("medium").alias("medium"))
    now = loans.groupBy("model_name").agg(F.coalesce(F.sum(F.when(F.col("served"), F.col("profit"))), F.lit(0.0)).alias("served_profit"))
    return chosen.join(now, "model_name").select(
        "model_name",
        F.col("low.cutoff").alias("low_cutoff"),
        F.col("medium.cutoff").alias("medium_cutoff"),
        F.col("low.loans").alias("approved"),
        safe_ratio(F.col("low.defaults"), F.col("low.loans")).alias("approved_default_rate"),
        F.col("low.profit").alias("approved_profit"),
        (F.col("medium.loans") - F.col("low.loans")).alias("reviewed"),
        (F.col("medium.profit") - F.col("low.profit")).alias("reviewed_profit"),
        "served_profit",
    )


def _profit_below() -> Column:
    """Profit below a cut-off; exactly zero where nothing is below, in spite of rounding."""
    return F.when(F.col("cum_loans") == F.col("loans"), F.lit(0.0)).otherwise(F.col("cum_profit") - F.col("profit"))


def expected_loss(running: DataFrame, model_pd: Column, has_features: Column, book_rate: float | None, loss_given_default: float = LOSS_GIVEN_DEFAULT) -> DataFrame:
    """PD, exposure and expected loss of loans that are still running; ``book_rate`` stands in where the model can't judge."""
    amount = F.col("loan_amount_requested").cast("double")
    exposure = F.when(is_finite(amount) & (amount > 0), amount)
    judged = has_features & model_pd.isNotNull()
    pd = F.when(judged, model_pd).otherwise(F.lit(book_rate).cast("double"))
    rows = running.select("application_id", exposure.alias("exposure"), F.when(judged, "MODEL").otherwise("BOOK_AVERAGE").alias("pd_source"), pd.alias("estimated_pd"))
    return rows.withColumn("expected_loss", F.col("estimated_pd") * F.col("exposure") * loss_given_default)


def loss_by_tier(losses: DataFrame, policy: RiskPolicy = SERVED_POLICY) -> DataFrame:
    """Loans, exposure and expected loss per risk tier; an empty tier has zeros. Loans without a PD stand under NONE."""
    tier = F.when(F.col("estimated_pd").isNull(), "NONE").otherwise(policy.tier(F.col("estimated_pd")))
    tiers = [*TIERS, "NONE"]
    sums = [
        a
        for t in tiers
        for a in (
            count_if(tier == t).alias(f"{t}_n"),
            *[F.coalesce(F.sum(F.when(tier == t, F.col(c))), F.lit(0.0)).alias(f"{t}_{c}") for c in ("exposure", "expected_loss")],
        )
    ]
    rows = [
        F.struct(F.lit(t).alias("risk_tier"), F.col(f"{t}_n").alias("loans"), F.col(f"{t}_exposure").alias("exposure"), F.col(f"{t}_expected_loss").alias("expected_loss"))
        for t in tiers
    ]
    return losses.agg(*sums).select(F.inline(F.array(*rows)))
