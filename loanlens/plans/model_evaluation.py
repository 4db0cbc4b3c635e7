"""Jobs evaluating the logged production models against the book's labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import evaluation as E
from loanlens.plans.decision_reports import labelled_set
from loanlens.plans.score_sets import LABELLED_SET_CTE

_COUNTS_CTE = """,
c AS (
  SELECT model_name,
         sum(CASE WHEN defaulted <> 1 AND estimated_pd <= 0.5 THEN 1 ELSE 0 END)::BIGINT AS tn,
         sum(CASE WHEN defaulted <> 1 AND estimated_pd > 0.5 THEN 1 ELSE 0 END)::BIGINT AS fp,
         sum(CASE WHEN defaulted = 1 AND estimated_pd <= 0.5 THEN 1 ELSE 0 END)::BIGINT AS fn,
         sum(CASE WHEN defaulted = 1 AND estimated_pd > 0.5 THEN 1 ELSE 0 END)::BIGINT AS tp,
         count(*) AS n
  FROM p GROUP BY 1)"""

_METRICS_CTE = _COUNTS_CTE + """,
m0 AS (
  SELECT *, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
  FROM c),
m AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2.0 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m0)"""

# Distinct scores with running positive/negative counts in descending order.
_CURVE_CTE = """,
d AS (
  SELECT model_name, estimated_pd AS t,
         sum(CASE WHEN defaulted = 1 THEN 1 ELSE 0 END)::BIGINT AS pos,
         sum(CASE WHEN defaulted = 1 THEN 0 ELSE 1 END)::BIGINT AS neg
  FROM p GROUP BY 1, 2),
cu AS (
  SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn, row_number() OVER w AS pt,
         sum(pos) OVER (PARTITION BY model_name) AS np, sum(neg) OVER (PARTITION BY model_name) AS nn
  FROM d WINDOW w AS (PARTITION BY model_name ORDER BY t DESC ROWS UNBOUNDED PRECEDING))"""


def run_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.confusion_matrix(labelled_set(spark, tables_dir))


CONFUSION_MATRIX_SQL = f"""
WITH {LABELLED_SET_CTE}{_COUNTS_CTE}
SELECT model_name, tn, fp, fn, tp, fp + fn AS errors,
       round_even(100.0 * ((fp + fn) / n), 2) AS error_pct,
       CASE WHEN fn + tp > 0 THEN round_even(100.0 * (fn / (fn + tp)), 2) END AS miss_pct,
       CASE WHEN tn + fp > 0 THEN round_even(100.0 * (fp / (tn + fp)), 2) END AS false_alarm_pct
FROM c
"""


def run_classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.classification_metrics(labelled_set(spark, tables_dir))


CLASSIFICATION_METRICS_SQL = f"""
WITH {LABELLED_SET_CTE}{_METRICS_CTE}
SELECT model_name, accuracy, precision, recall, f1 FROM m
"""


def run_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.classification_report(labelled_set(spark, tables_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH {LABELLED_SET_CTE}{_COUNTS_CTE},
k AS (
  SELECT *, tn + fp AS s0, tp + fn AS s1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1
  FROM c),
f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2.0 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2.0 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1
  FROM k)
SELECT model_name, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, n FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model_name, 'weighted avg',
       CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END,
       CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END,
       CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END, n FROM f
"""


def run_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.roc_curve(labelled_set(spark, tables_dir))


ROC_CURVE_SQL = f"""
WITH {LABELLED_SET_CTE}{_CURVE_CTE}
SELECT model_name, 0 AS point, NULL::DOUBLE AS threshold, 0::BIGINT AS tp, 0::BIGINT AS fp, 0.0::DOUBLE AS tpr, 0.0::DOUBLE AS fpr
FROM (SELECT DISTINCT model_name FROM p)
UNION ALL
SELECT model_name, pt::INTEGER, t, cp::BIGINT, cn::BIGINT,
       CASE WHEN np > 0 THEN cp / np END, CASE WHEN nn > 0 THEN cn / nn END
FROM cu
"""


def run_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.roc_auc(labelled_set(spark, tables_dir))


ROC_AUC_SQL = f"""
WITH {LABELLED_SET_CTE}{_CURVE_CTE}
SELECT model_name, max(np)::BIGINT AS positives, max(nn)::BIGINT AS negatives,
       CASE WHEN max(np) > 0 AND max(nn) > 0
            THEN sum(neg * (2 * (cp - pos) + pos)) / (2 * max(np) * max(nn)) END AS auc
FROM cu GROUP BY model_name
"""


def run_precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.precision_recall_curve(labelled_set(spark, tables_dir))


PRECISION_RECALL_CURVE_SQL = f"""
WITH {LABELLED_SET_CTE}{_CURVE_CTE}
SELECT model_name, pt::INTEGER AS point, t AS threshold, cp / (cp + cn) AS precision,
       CASE WHEN np > 0 THEN cp / np END AS recall, np / (np + nn) AS baseline
FROM cu
"""


def run_average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.average_precision(labelled_set(spark, tables_dir))


AVERAGE_PRECISION_SQL = f"""
WITH {LABELLED_SET_CTE}{_CURVE_CTE}
SELECT model_name, CASE WHEN max(np) > 0 THEN sum(pos * cp / (cp + cn)) / max(np) END AS average_precision
FROM cu GROUP BY model_name
"""


def run_calibration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.calibration_report(labelled_set(spark, tables_dir))


CALIBRATION_REPORT_SQL = f"""
WITH {LABELLED_SET_CTE},
b AS (
  SELECT model_name, estimated_pd AS pd, defaulted::DOUBLE AS y,
         CASE WHEN estimated_pd <= 0.2 THEN 1 WHEN estimated_pd <= 0.4 THEN 2 WHEN estimated_pd <= 0.6 THEN 3
              WHEN estimated_pd <= 0.8 THEN 4 ELSE 5 END AS bin
  FROM p)
SELECT model_name, 0 AS bin, count(*) AS n, avg(pd) AS mean_pd, avg(y) AS observed_rate,
       abs(avg(pd) - avg(y)) AS abs_gap, avg((pd - y) * (pd - y)) AS brier
FROM b GROUP BY model_name
UNION ALL
SELECT model_name, bin, count(*), avg(pd), avg(y), abs(avg(pd) - avg(y)), NULL
FROM b GROUP BY model_name, bin
"""


def run_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.threshold_sweep(labelled_set(spark, tables_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH {LABELLED_SET_CTE},
th AS (SELECT * FROM (VALUES (0.2::DOUBLE), (0.3), (0.4), (0.5), (0.6), (0.7)) v(t)),
g AS (
  SELECT model_name, t, count(*) AS n,
         sum(CASE WHEN estimated_pd >= t THEN 1 ELSE 0 END)::BIGINT AS k,
         sum(CASE WHEN estimated_pd >= t AND defaulted = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN defaulted = 1 THEN 1 ELSE 0 END) AS pos
  FROM p CROSS JOIN th GROUP BY 1, 2),
m AS (
  SELECT *, CASE WHEN k > 0 THEN tp / k ELSE 0 END AS precision,
            CASE WHEN pos > 0 THEN tp / pos ELSE 0 END AS recall,
            round_even(100.0 * (k / n), 2) AS rej
  FROM g)
SELECT model_name, t AS threshold, k AS predicted_defaults, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2.0 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       round_even(100.0 - rej, 2) AS approval_pct, rej AS rejection_pct
FROM m
"""


def run_model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.model_leaderboard(labelled_set(spark, tables_dir))


MODEL_LEADERBOARD_SQL = f"""
WITH {LABELLED_SET_CTE}{_METRICS_CTE},
fd AS (
  SELECT model_name, fold, estimated_pd AS t,
         sum(CASE WHEN defaulted = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN defaulted = 1 THEN 0 ELSE 1 END) AS neg
  FROM p GROUP BY 1, 2, 3),
fc AS (
  SELECT *, sum(pos) OVER w AS cp, sum(pos) OVER (PARTITION BY model_name, fold) AS np,
         sum(neg) OVER (PARTITION BY model_name, fold) AS nn
  FROM fd WINDOW w AS (PARTITION BY model_name, fold ORDER BY t DESC ROWS UNBOUNDED PRECEDING)),
fa AS (
  SELECT model_name, fold, sum(neg * (2 * (cp - pos) + pos)) / (2 * max(np) * max(nn)) AS auc
  FROM fc GROUP BY 1, 2 HAVING max(np) > 0 AND max(nn) > 0),
cv AS (SELECT model_name, avg(auc) AS cv_auc_mean, stddev_pop(auc) AS cv_auc_std FROM fa GROUP BY 1),
wd AS (
  SELECT model_name, estimated_pd AS t,
         sum(CASE WHEN defaulted = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN defaulted = 1 THEN 0 ELSE 1 END) AS neg
  FROM p GROUP BY 1, 2),
wc AS (
  SELECT *, sum(pos) OVER w AS cp, sum(pos) OVER (PARTITION BY model_name) AS np,
         sum(neg) OVER (PARTITION BY model_name) AS nn
  FROM wd WINDOW w AS (PARTITION BY model_name ORDER BY t DESC ROWS UNBOUNDED PRECEDING)),
wa AS (
  SELECT model_name, CASE WHEN max(np) > 0 AND max(nn) > 0
                          THEN sum(neg * (2 * (cp - pos) + pos)) / (2 * max(np) * max(nn)) END AS auc
  FROM wc GROUP BY 1),
br AS (SELECT model_name, avg((estimated_pd - defaulted) * (estimated_pd - defaulted)) AS brier FROM p GROUP BY 1),
bd AS (
  SELECT wa.model_name, cv.cv_auc_mean, cv.cv_auc_std, wa.auc, m.accuracy, m.precision, m.recall, m.f1, br.brier
  FROM wa LEFT JOIN cv USING (model_name) JOIN m USING (model_name) JOIN br USING (model_name))
SELECT *, CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name) AS INTEGER) AS auc_rank,
       row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM bd
"""
