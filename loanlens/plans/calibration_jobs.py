"""Jobs that make logged probabilities of default usable for pricing: calibration, certainty, profitable cut-offs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import calibration as C
from loanlens.operators import decisions as D
from loanlens.operators import lending_value as L
from loanlens.plans.decision_reports import labelled_set
from loanlens.plans.score_sets import LABELLED_SET_CTE
from loanlens.session import new_output_path, stored
from loanlens.sources.tables import Tables


def run_recalibrated_pd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled score with its calibrated PD, by a map fitted on the model's other folds.

    The map of each model, fitted on all its rows, is saved for later scoring as an MLlib model, and its Brier
    score before and after is written beside them.
    """
    labelled = stored(labelled_set(spark, tables_dir), "labelled_scores")
    rates = stored(C.score_rates(labelled), "score_rates")
    root = new_output_path(spark, "calibration")
    # One fit per model and fold: their number does not follow the rows.
    keys = [tuple(r) for r in rates.select("model_name", "fold").distinct().collect()]
    models = sorted({model for model, _ in keys})

    def save(place: int) -> None:
        C.fit_calibration(rates.where(rates.model_name == models[place])).write().save(f"{root}/map={place:04d}")

    with ThreadPoolExecutor(max_workers=6) as pool:
        saved = pool.map(save, range(len(models)))
        fitted = pool.map(lambda key: C.fit_calibration(rates.where((rates.model_name == key[0]) & (rates.fold != key[1]))), keys)
        maps = dict(zip(keys, fitted, strict=True))
        list(saved)
    if models:
        spark.createDataFrame(list(enumerate(models)), "map int, model_name string").write.parquet(f"{root}/models")
    scored = stored(C.calibrated(labelled, maps), "calibrated_scores")
    C.brier_change(scored).write.parquet(f"{root}/brier")
    return scored.drop("defaulted")


RECALIBRATED_PD_SQL = f"""
WITH {LABELLED_SET_CTE},
c AS (SELECT model_name, held, estimated_pd AS x, count(*) AS n, sum(defaulted) AS d
      FROM p JOIN (SELECT DISTINCT fold AS held FROM p) ON fold <> held GROUP BY ALL),
o AS (SELECT *, row_number() OVER w AS i, sum(n) OVER w AS cn, sum(d) OVER w AS cd FROM c WINDOW w AS (PARTITION BY model_name, held ORDER BY x)),
means AS (SELECT model_name, held, a.i AS s, b.i AS e, (b.cd - a.cd + a.d) / (b.cn - a.cn + a.n) AS m
          FROM o a JOIN o b USING (model_name, held) WHERE a.i <= b.i),
least AS (SELECT *, min(m) OVER (PARTITION BY model_name, held, s ORDER BY e DESC) AS l FROM means),
fit AS (SELECT model_name, held AS fold, x, y FROM o JOIN (SELECT model_name, held, e AS i, max(l) AS y FROM least GROUP BY ALL) USING (model_name, held, i)),
j AS (SELECT p.model_name, record_id, p.fold, estimated_pd AS pd, lo.x AS x0, lo.y AS y0, hi.x AS x1, hi.y AS y1
      FROM p ASOF LEFT JOIN fit lo ON p.model_name = lo.model_name AND p.fold = lo.fold AND estimated_pd >= lo.x
             ASOF LEFT JOIN fit hi ON p.model_name = hi.model_name AND p.fold = hi.fold AND estimated_pd <= hi.x)
SELECT model_name, record_id, fold, pd AS estimated_pd,
       CASE WHEN x0 IS NULL THEN y1 WHEN x1 IS NULL OR x0 = x1 THEN y0 ELSE y0 + (y1 - y0) * (pd - x0) / (x1 - x0) END AS calibrated_pd
FROM j
"""


def run_metric_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model's metrics might lie elsewhere, and how often each model would be the best."""
    return C.metric_confidence(stored(labelled_set(spark, tables_dir), "labelled_scores"))


def run_profitable_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the cut-offs that earn the most, and what the served policy earns."""
    t = Tables(spark, tables_dir)
    labelled = D.labelled_scores(D.latest_scores(t.score_log), t.coded_applicants, attributes=L.LOAN_TERMS)
    return L.profitable_cutoffs(stored(labelled, "labelled_loans"))


_R = L.ANNUAL_RATE_PCT / 12 / 100

PROFITABLE_CUTOFFS_SQL = f"""
WITH {LABELLED_SET_CTE},
terms AS (SELECT record_id, max(credit_amount) AS amount, max(duration_in_months) AS months FROM coded_applicants GROUP BY 1),
l AS (SELECT p.*, CASE WHEN defaulted = 1 THEN -0.45 * amount
                       ELSE months * amount * {_R!r} * pow({1 + _R!r}, months) / (pow({1 + _R!r}, months) - 1) - amount END AS profit
      FROM p JOIN terms USING (record_id) WHERE amount BETWEEN 100 AND 200000 AND months BETWEEN 1 AND 120),
cuts AS (SELECT DISTINCT model_name, estimated_pd AS c FROM l UNION SELECT model_name, 1.0 FROM l),
b AS (SELECT cuts.model_name, c, count(l.record_id) AS n, coalesce(sum(defaulted), 0) AS d, coalesce(sum(profit), 0) AS v
      FROM cuts LEFT JOIN l ON l.model_name = cuts.model_name AND estimated_pd < c GROUP BY ALL),
m AS (SELECT DISTINCT ON (model_name) * FROM b ORDER BY model_name, v DESC, c),
lo AS (SELECT DISTINCT ON (b.model_name) b.* FROM b JOIN m USING (model_name) WHERE b.c <= m.c AND (b.n = 0 OR b.d / b.n <= 0.15)
       ORDER BY b.model_name, b.v DESC, b.c)
SELECT model_name, lo.c AS low_cutoff, m.c AS medium_cutoff, lo.n AS approved, lo.d / nullif(lo.n, 0) AS approved_default_rate,
       lo.v AS approved_profit, m.n - lo.n AS reviewed, m.v - lo.v AS reviewed_profit,
       (SELECT coalesce(sum(profit), 0) FROM l WHERE l.model_name = m.model_name AND estimated_pd < 0.2) AS served_profit
FROM m JOIN lo USING (model_name)
"""
