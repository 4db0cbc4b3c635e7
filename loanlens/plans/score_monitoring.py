"""Jobs that watch the production models through their score logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import decisions as D
from loanlens.operators import monitoring as M
from loanlens.plans.decision_reports import labelled_set
from loanlens.plans.score_sets import LABELLED_SET_CTE, RISK_SCORE_SQL, SERVED_DECISION_SQL
from loanlens.plans.sql_text import strip
from loanlens.session import new_output_path
from loanlens.sources.tables import Tables

PROTECTED_ATTRIBUTES = ["personal_status_sex", "foreign_worker"]


def every_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.all_scores(t.score_log, t.rescore_log)


_VALID = "(estimated_pd IS NOT NULL AND NOT isnan(estimated_pd) AND estimated_pd >= 0 AND estimated_pd <= 1)"
_EVERY_SCORE_CTE = f"""every_score AS (
  SELECT *, coalesce({_VALID}, false) AS ok FROM (
    SELECT score_id, model_name, model_version, record_id, scored_at, estimated_pd FROM score_log
    UNION SELECT score_id, model_name, model_version, record_id, scored_at, estimated_pd FROM rescore_log))"""


def run_score_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model's scores have moved from its first month, month by month."""
    return M.score_drift(every_score(spark, tables_dir))


SCORE_DRIFT_REPORT_SQL = f"""
WITH {_EVERY_SCORE_CTE},
s AS (SELECT *, date_trunc('month', scored_at AT TIME ZONE 'UTC')::DATE AS month,
             CASE WHEN ok THEN len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda e: estimated_pd >= e)) END AS bin
      FROM every_score),
m AS (SELECT model_name, month, count(*) FILTER (WHERE ok) AS n_scores, count(*) FILTER (WHERE NOT ok) AS n_invalid,
             avg(estimated_pd) FILTER (WHERE ok) AS mean_pd FROM s GROUP BY ALL),
base AS (SELECT model_name, min(month) AS month FROM m WHERE n_scores > 0 GROUP BY 1),
c AS (SELECT model_name, month, bin, count(*) AS c FROM s WHERE ok GROUP BY ALL),
grid AS (SELECT model_name, month, n_scores, bin FROM m, range(10) r(bin) WHERE n_scores > 0),
share AS (SELECT grid.*, greatest(coalesce(c, 0) / n_scores, 0.0001) AS p FROM grid LEFT JOIN c USING (model_name, month, bin)),
psi AS (SELECT a.model_name, a.month, sum((a.p - b.p) * ln(a.p / b.p)) AS psi
        FROM share a JOIN base USING (model_name)
        JOIN share b ON b.model_name = a.model_name AND b.month = base.month AND b.bin = a.bin GROUP BY ALL)
SELECT m.model_name, m.month, n_scores, n_invalid, mean_pd, psi FROM m LEFT JOIN psi USING (model_name, month)
"""


def run_tier_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier moves of records scored more than once; the matrix of first and latest tiers is written beside them."""
    path = new_output_path(spark, "tier_moves")
    M.tier_moves(every_score(spark, tables_dir)).write.parquet(path)
    moves = spark.read.parquet(path)
    M.migration_matrix(moves).write.parquet(new_output_path(spark, "tier_migration_matrix"))
    return moves


TIER_MIGRATION_SQL = f"""
WITH {_EVERY_SCORE_CTE},
r AS (SELECT *, count(*) OVER w AS n, row_number() OVER (PARTITION BY model_name, record_id ORDER BY scored_at, score_id) AS up
      FROM every_score WHERE ok WINDOW w AS (PARTITION BY model_name, record_id)),
e AS (SELECT a.model_name, a.record_id, a.n AS n_scores, a.scored_at AS first_at, b.scored_at AS latest_at,
             a.estimated_pd AS first_pd, b.estimated_pd AS latest_pd,
             CASE WHEN a.estimated_pd < 0.2 THEN 1 WHEN a.estimated_pd < 0.45 THEN 2 ELSE 3 END AS ft,
             CASE WHEN b.estimated_pd < 0.2 THEN 1 WHEN b.estimated_pd < 0.45 THEN 2 ELSE 3 END AS lt
      FROM r a JOIN r b USING (model_name, record_id) WHERE a.n > 1 AND a.up = 1 AND b.up = b.n)
SELECT model_name, record_id, n_scores, first_at, latest_at, first_pd, latest_pd,
       ['LOW', 'MEDIUM', 'HIGH'][ft] AS first_tier, ['LOW', 'MEDIUM', 'HIGH'][lt] AS latest_tier,
       CASE WHEN lt > ft THEN 'WORSENED' WHEN lt < ft THEN 'IMPROVED' ELSE 'UNCHANGED' END AS movement
FROM e
"""


def run_fairness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval and error rates per personal-status and foreign-worker group, for each model."""
    t = Tables(spark, tables_dir)
    labelled = D.labelled_scores(D.latest_scores(t.score_log), t.coded_applicants, attributes=PROTECTED_ATTRIBUTES)
    return M.group_treatment(labelled, PROTECTED_ATTRIBUTES)


def _group_rows(attribute: str) -> str:
    return (
        f"SELECT p.model_name, '{attribute}' AS attribute, coalesce(nullif(upper({strip(attribute)}), ''), 'MISSING') AS group_value, "
        f"p.defaulted, {SERVED_DECISION_SQL} AS d FROM p "
        f"JOIN (SELECT record_id, max({attribute}) AS {attribute} FROM coded_applicants GROUP BY 1) USING (record_id)"
    )


FAIRNESS_AUDIT_SQL = f"""
WITH {LABELLED_SET_CTE},
l AS ({" UNION ALL ".join(_group_rows(a) for a in PROTECTED_ATTRIBUTES)}),
g AS (SELECT model_name, attribute, group_value, count(*) AS applicants,
             avg((defaulted = 1)::INT) AS default_rate, avg((d = 'APPROVE')::INT) AS approval_rate,
             avg((d = 'REJECT')::INT) FILTER (WHERE defaulted = 0) AS good_rejected_rate,
             avg((d = 'APPROVE')::INT) FILTER (WHERE defaulted = 1) AS bad_approved_rate
      FROM l GROUP BY ALL)
SELECT *, approval_rate / nullif(max(approval_rate) OVER (PARTITION BY model_name, attribute), 0) AS approval_ratio FROM g
"""


def run_score_histogram_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-score histogram of defaulted and repaid loans for each model."""
    return M.score_histogram(labelled_set(spark, tables_dir))


SCORE_HISTOGRAM_BY_CLASS_SQL = f"""
WITH {LABELLED_SET_CTE},
c AS (SELECT model_name, defaulted, least(floor({RISK_SCORE_SQL} / 5) + 1, 20)::INT AS bin, count(*) AS c FROM p GROUP BY ALL),
grid AS (SELECT model_name, y::INT AS defaulted, b::INT AS bin
         FROM (SELECT DISTINCT model_name FROM p), range(2) r(y), range(1, 21) s(b))
SELECT model_name, defaulted, bin, 5.0::DOUBLE * (bin - 1) AS lower, 5.0::DOUBLE * bin AS upper, coalesce(c, 0) AS count,
       coalesce(c, 0) / nullif(sum(coalesce(c, 0)) OVER (PARTITION BY model_name, defaulted), 0) AS share
FROM grid LEFT JOIN c USING (model_name, defaulted, bin)
"""
