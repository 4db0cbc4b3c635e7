"""What rejected applicants would have to change to be approved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.operators.decisions import SERVED_POLICY, RiskPolicy
from loanlens.operators.training import LogisticScorer

# Fields that an applicant can change, by asking for another loan or by putting affairs in order.
CHANGEABLE = [
    "duration_in_months", "credit_amount", "installment_rate_pct_disposable_income", "status_existing_checking_account",
    "savings_account_bonds", "other_debtors_guarantors", "other_installment_plans",
]


def _options(scorer: LogisticScorer, fields: list[str]) -> list[Column]:
    """Per field, the value that lowers the log-odds of default most, and by how much."""
    weights = dict(zip(scorer.prep.feature_names, map(float, scorer.model.coefficients.toArray()), strict=True))
    out = []
    for field in fields:
        now = F.col(field)
        if field in spec.NUMERIC_RANGES:
            per_unit = weights[field] / scorer.prep.stds[field]
            # Less is the only direction an applicant is asked to go in.
            best, gain = F.lit(float(spec.NUMERIC_RANGES[field][0])), per_unit * (now - spec.NUMERIC_RANGES[field][0])
            unit = F.lit(per_unit)
        else:
            codes = {code: weights[f"{field}={code}"] for code in scorer.prep.vocab[field]}
            if not codes:
                continue
            target = min(codes, key=lambda code: (codes[code], code))
            known = F.create_map(*[F.lit(x) for pair in codes.items() for x in pair])
            best, gain, unit = F.lit(target), F.coalesce(F.try_element_at(known, now), F.lit(0.0)) - codes[target], F.lit(None).cast("double")
        out.append(F.struct(gain.alias("gain"), F.lit(field).alias("field"), now.cast("string").alias("current"), best.cast("string").alias("proposed"), unit.alias("unit")))
    return out


def approval_paths(applicants: DataFrame, scorer: LogisticScorer, policy: RiskPolicy = SERVED_POLICY, fields: list[str] = CHANGEABLE) -> DataFrame:
    """``(record_id, estimated_pd, n_changes, changes, changed_pd)`` for every rejected applicant.

    The model adds up what each field contributes, so the changes with the largest effect, taken in turn until the
    PD is below the approval cut-off, are the fewest possible. If the last one is a number, it is lowered only as
    far as needed, to a whole number. Where all changes together don't suffice, ``n_changes`` and ``changes`` are
    null and ``changed_pd`` is the PD after all of them.
    """
    odds = lambda pd: F.log(pd / (1 - pd))
    rejected = applicants.withColumn("estimated_pd", scorer.pd()).where(policy.tier(F.col("estimated_pd")) == "HIGH")
    useful = F.filter(F.array(*_options(scorer, fields)), lambda o: o["gain"] > 0)
    rows = rejected.select(spec.CODED_ID, "estimated_pd", F.sort_array(useful, asc=False).alias("options"))
    total = lambda options: F.aggregate(options, F.lit(0.0), lambda sum_, o: sum_ + o["gain"])
    # A hair more than the cut-off asks for, since a PD equal to it is not approved.
    needed = odds(F.col("estimated_pd")) - odds(F.lit(policy.low_cutoff)) + 1e-9
    # Slices of no options never count as enough, so the sequence may start at one.
    counts = F.filter(F.sequence(F.lit(1), F.greatest(F.size("options"), F.lit(1))), lambda k: total(F.slice("options", 1, k)) >= F.col("needed"))
    rows = rows.withColumn("needed", needed).withColumn("n_changes", F.get(counts, F.lit(0)))
    taken = F.slice("options", 1, F.coalesce("n_changes", F.size("options")))
    rows = rows.withColumn("taken", taken).withColumn("spare", total(F.col("taken")) - F.col("needed"))
    last = F.get("taken", F.size("taken") - 1)
    # What the last change does beyond the need is given back in whole units.
    back = F.when(F.col("n_changes").isNotNull() & last["unit"].isNotNull(), F.floor(F.col("spare") / last["unit"]).cast("double")).otherwise(F.lit(0.0))
    rows = rows.withColumn("back", F.when(F.size("taken") > 0, back).otherwise(F.lit(0.0)))
    eased = lambda o, i: F.when((i == F.size("taken") - 1) & o["unit"].isNotNull(), (o["proposed"].try_cast("double") + F.col("back")).cast("string")).otherwise(o["proposed"])
    changes = F.transform("taken", lambda o, i: F.struct(o["field"].alias("field"), o["current"].alias("current"), eased(o, i).alias("proposed")))
    returned = F.when(F.col("back") > 0, F.col("back") * last["unit"]).otherwise(F.lit(0.0))
    after = odds(F.col("estimated_pd")) - total(F.col("taken")) + returned
    return rows.select(
        spec.CODED_ID, "estimated_pd", "n_changes", F.when(F.col("n_changes").isNotNull(), changes).alias("changes"), (1 / (1 + F.exp(-after))).alias("changed_pd")
    )
