"""Retail decisions, model comparison, point-in-time features and the walk-forward backtest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from loanlens.operators import underwriting as U
from loanlens.operators.evaluation import roc_auc
from loanlens.plans import modelling as MO
from loanlens.plans import underwriting_jobs as UJ
from loanlens.sources.tables import Tables


@pytest.fixture(scope="module")
def sources(spark, medium_dir):
    t = Tables(spark, medium_dir)
    return t.applications, t.bureau_reports, t.bank_months, t.obligations


def test_retail_decisions_follow_the_pd_and_the_split_quota(spark, medium_dir):
    got = MO.run_retail_credit_decisions(spark, medium_dir)
    rows = got.collect()
    assert len({r.applicant_id for r in rows}) == len(rows)
    for y in (0, 1):
        of_class = [r for r in rows if r.defaulted == y]
        assert sum(r.split == "test" for r in of_class) == round(0.2 * len(of_class))
    for r in rows:
        assert abs(r.risk_score - 100 * (1 - r.estimated_pd)) < 0.02
        if r.estimated_pd not in (0.15, 0.4):  # shown rounded, decided unrounded
            want = ("LOW", "APPROVE") if r.estimated_pd < 0.15 else ("MEDIUM", "MANUAL REVIEW") if r.estimated_pd < 0.4 else ("HIGH", "REJECT")
            assert (r.risk_tier, r.decision) == want
    assert roc_auc(got.where("split = 'test'"), ["split"]).first().auc > 0.65


def test_with_everything_past_the_features_are_those_of_today(sources):
    apps, *others = sources
    late = apps.withColumn("submitted_at", F.lit("2100-01-01").cast("timestamp"))
    then = U.assessed_at_submission(late, *others).select("application_id", *U.FEATURE_COLUMNS)
    now = U.credit_feature_table(late, *others)
    assert then.count() == now.count() and then.exceptAll(now).isEmpty()


def test_features_equal_those_of_sources_cut_at_submission(sources):
    apps, bureau, bank, obligations = sources
    then = U.assessed_at_submission(*sources).select("application_id", *U.FEATURE_COLUMNS)
    for one in apps.dropDuplicates(["application_id"]).sort(F.xxhash64("application_id")).limit(2).collect():
        at = F.lit(one.submitted_at)
        alone = U.credit_feature_table(
            apps.where(F.col("application_id") == one.application_id),
            bureau.where(F.col("pulled_at") <= at),
            bank.where(F.col("month").cast("timestamp") <= at),
            obligations.where(F.col("reported_at") <= at),
        )
        assert then.where(F.col("application_id") == one.application_id).collect() == alone.collect()


def test_later_rows_leave_earlier_quarters_as_they_are(spark, medium_dir):
    book = UJ.granted_applications(spark, medium_dir).where("submitted_at < '2024-04-01'")
    whole = {r.quarter: r for r in UJ.walk_forward(book).collect()}
    early = {r.quarter: r for r in UJ.walk_forward(book.where("submitted_at < '2024-01-01'")).collect()}
    assert set(early) < set(whole)
    for quarter, r in early.items():
        assert (r.n_train, r.n_test, r.test_defaults, r.approved) == tuple(
            whole[quarter][c] for c in ("n_train", "n_test", "test_defaults", "approved")
        )
        assert r.mean_pd == pytest.approx(whole[quarter].mean_pd, abs=1e-6)
    assert whole[min(whole)].n_train == 0 and whole[min(whole)].mean_pd is None
