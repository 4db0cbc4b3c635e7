"""SQL fragments for the scored and labelled sets, shared by the report SQL."""

# The scored set: latest row per (model, record), valid PDs only.
SCORED_SET_CTE = """
s AS (
  SELECT score_id, model_name, model_version, record_id, scored_at, estimated_pd, fold
  FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, record_id
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM score_log)
  WHERE rn = 1 AND estimated_pd IS NOT NULL AND NOT isnan(estimated_pd)
    AND estimated_pd >= 0 AND estimated_pd <= 1
)"""

# The labelled set: the scored set with the book's label.
LABELLED_SET_CTE = SCORED_SET_CTE + """,
lab AS (
  SELECT record_id, max(defaulted) AS defaulted FROM coded_applicants
  GROUP BY record_id HAVING max(defaulted) IS NOT NULL
),
p AS (SELECT s.*, lab.defaulted FROM s JOIN lab USING (record_id))"""

SERVED_TIER_SQL = "CASE WHEN estimated_pd < 0.20 THEN 'LOW' WHEN estimated_pd < 0.45 THEN 'MEDIUM' ELSE 'HIGH' END"
SERVED_DECISION_SQL = (
    "CASE WHEN estimated_pd < 0.20 THEN 'APPROVE' WHEN estimated_pd < 0.45 THEN 'MANUAL REVIEW' ELSE 'REJECT' END"
)
RISK_SCORE_SQL = "round_even((1 - estimated_pd) * 100, 4)"
