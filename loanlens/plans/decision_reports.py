"""Jobs over the production score log: policy, decisions, tiers, exemplars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import decisions as D
from loanlens.plans.score_sets import (
    LABELLED_SET_CTE,
    RISK_SCORE_SQL,
    SCORED_SET_CTE,
    SERVED_DECISION_SQL,
    SERVED_TIER_SQL,
)
from loanlens.sources.tables import Tables


def scored_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.latest_scores(Tables(spark, tables_dir).score_log)


def labelled_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.labelled_scores(D.latest_scores(t.score_log), t.coded_applicants)


def run_apply_risk_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = Tables(spark, tables_dir).score_log.select("score_id", "model_name", "record_id", "estimated_pd")
    return D.apply_risk_policy(log)


APPLY_RISK_POLICY_SQL = f"""
SELECT score_id, model_name, record_id, estimated_pd,
       CASE WHEN ok THEN {RISK_SCORE_SQL} END AS risk_score,
       CASE WHEN ok THEN {SERVED_TIER_SQL} END AS risk_tier,
       CASE WHEN ok THEN {SERVED_DECISION_SQL} END AS decision,
       CASE WHEN ok THEN NULL ELSE 'INVALID_PD' END AS error
FROM (SELECT *, coalesce(estimated_pd IS NOT NULL AND NOT isnan(estimated_pd)
                         AND estimated_pd >= 0 AND estimated_pd <= 1, false) AS ok
      FROM score_log)
"""


def run_decision_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decision_distribution(scored_set(spark, tables_dir))


DECISION_DISTRIBUTION_SQL = f"""
WITH {SCORED_SET_CTE}
SELECT model_name, decision, count(*) AS count,
       round_even(count(*) / sum(count(*)) OVER (PARTITION BY model_name), 4) AS share
FROM (SELECT model_name, {SERVED_DECISION_SQL} AS decision FROM s)
GROUP BY model_name, decision
"""


def run_decision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decision_audit(labelled_set(spark, tables_dir))


DECISION_AUDIT_SQL = f"""
WITH {LABELLED_SET_CTE},
g AS (
  SELECT model_name, {SERVED_DECISION_SQL} AS decision, count(*) AS applicants,
         sum(CASE WHEN defaulted = 1 THEN 1 ELSE 0 END) AS defaults,
         avg({RISK_SCORE_SQL}) AS ms, avg(estimated_pd) AS mp
  FROM p GROUP BY ALL)
SELECT model_name, decision, applicants, defaults,
       round_even(defaults / applicants, 4) AS default_rate,
       round_even(ms, 2) AS mean_score, round_even(mp, 4) AS mean_pd,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY mp, decision) AS INTEGER) AS pd_order
FROM g
"""


def run_portfolio_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.portfolio_segmentation(labelled_set(spark, tables_dir))


PORTFOLIO_SEGMENTATION_SQL = f"""
WITH {LABELLED_SET_CTE},
q AS (SELECT model_name, {SERVED_TIER_SQL} AS risk_tier, estimated_pd, {RISK_SCORE_SQL} AS risk_score, defaulted FROM p),
tiers AS (SELECT * FROM (VALUES ('LOW'), ('MEDIUM'), ('HIGH')) t(risk_tier)),
grid AS (SELECT DISTINCT q.model_name, tiers.risk_tier FROM q, tiers),
tot AS (SELECT model_name, count(*) AS n FROM q GROUP BY 1),
g AS (
  SELECT model_name, risk_tier, count(*) AS c, sum(CASE WHEN defaulted = 1 THEN 1 ELSE 0 END) AS d,
         min(estimated_pd) AS pmin, max(estimated_pd) AS pmax, min(risk_score) AS smin, max(risk_score) AS smax,
         avg(estimated_pd) AS pavg, avg(risk_score) AS savg
  FROM q GROUP BY 1, 2)
SELECT grid.model_name, grid.risk_tier, coalesce(c, 0) AS count,
       coalesce(round_even(100.0 * c / tot.n, 2), 0) AS share_pct,
       coalesce(pmin, 0) AS pd_min, coalesce(pmax, 0) AS pd_max,
       coalesce(smin, 0) AS score_min, coalesce(smax, 0) AS score_max,
       coalesce(round_even(100.0 * d / c, 2), 0) AS observed_default_pct,
       coalesce(round_even(pavg * 100, 2), 0) AS mean_pd_pct,
       coalesce(round_even(savg, 2), 0) AS mean_score
FROM grid JOIN tot USING (model_name) LEFT JOIN g USING (model_name, risk_tier)
"""


def run_policy_variant_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.policy_variant_comparison(scored_set(spark, tables_dir))


POLICY_VARIANT_COMPARISON_SQL = f"""
WITH {SCORED_SET_CTE},
v AS (
  SELECT model_name, {SERVED_TIER_SQL} AS served,
         CASE WHEN round_even(estimated_pd, 4) <= 0.20 THEN 'LOW'
              WHEN round_even(estimated_pd, 4) <= 0.45 THEN 'MEDIUM' ELSE 'HIGH' END AS rounded,
         CASE WHEN estimated_pd < 0.15 THEN 'LOW' WHEN estimated_pd < 0.40 THEN 'MEDIUM' ELSE 'HIGH' END AS strict
  FROM s),
long AS (
  SELECT model_name, 'served' AS variant, served AS tier, false AS ch FROM v
  UNION ALL SELECT model_name, 'rounded', rounded, rounded <> served FROM v
  UNION ALL SELECT model_name, 'strict', strict, strict <> served FROM v),
tiers AS (SELECT * FROM (VALUES ('LOW'), ('MEDIUM'), ('HIGH')) t(risk_tier)),
chg AS (SELECT model_name, variant, sum(CASE WHEN ch THEN 1 ELSE 0 END) AS changed FROM long GROUP BY 1, 2),
cnt AS (SELECT model_name, variant, tier AS risk_tier, count(*) AS c FROM long GROUP BY 1, 2, 3)
SELECT chg.model_name, chg.variant, tiers.risk_tier, coalesce(cnt.c, 0) AS count, chg.changed
FROM chg CROSS JOIN tiers
LEFT JOIN cnt ON cnt.model_name = chg.model_name AND cnt.variant = chg.variant AND cnt.risk_tier = tiers.risk_tier
"""


def run_exemplar_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.exemplar_applicants(labelled_set(spark, tables_dir))


EXEMPLAR_APPLICANTS_SQL = f"""
WITH {LABELLED_SET_CTE},
r AS (
  SELECT model_name, record_id, estimated_pd, {RISK_SCORE_SQL} AS risk_score, {SERVED_TIER_SQL} AS risk_tier,
         CASE WHEN estimated_pd > 0.5 THEN 1 ELSE 0 END AS predicted, CAST(defaulted AS INTEGER) AS actual,
         row_number() OVER (PARTITION BY model_name ORDER BY estimated_pd DESC, record_id) AS r_hi,
         row_number() OVER (PARTITION BY model_name ORDER BY estimated_pd, record_id) AS r_lo,
         row_number() OVER (PARTITION BY model_name ORDER BY abs(estimated_pd - 0.5), record_id) AS r_mid
  FROM p)
SELECT model_name, 'highest' AS kind, record_id, estimated_pd, risk_score, risk_tier, predicted, actual FROM r WHERE r_hi = 1
UNION ALL SELECT model_name, 'lowest', record_id, estimated_pd, risk_score, risk_tier, predicted, actual FROM r WHERE r_lo = 1
UNION ALL SELECT model_name, 'closest_to_half', record_id, estimated_pd, risk_score, risk_tier, predicted, actual FROM r WHERE r_mid = 1
"""
