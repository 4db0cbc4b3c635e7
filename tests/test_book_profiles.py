"""Profiling jobs over the labelled books agree with their SQL."""

from __future__ import annotations

import pytest

from loanlens.plans import book_profiles as BP
from tests.oracle import assert_matches_sql

CASES = [
    (BP.run_table_overview, BP.TABLE_OVERVIEW_SQL),
    (BP.run_missing_value_report, BP.MISSING_VALUE_REPORT_SQL),
    (BP.run_duplicate_report, BP.DUPLICATE_REPORT_SQL),
    (BP.run_class_balance, BP.CLASS_BALANCE_SQL),
    (BP.run_dataset_comparison, BP.DATASET_COMPARISON_SQL),
    (BP.run_numeric_summary, BP.NUMERIC_SUMMARY_SQL),
    (BP.run_coded_numeric_profile, BP.CODED_NUMERIC_PROFILE_SQL),
    (BP.run_category_frequencies, BP.CATEGORY_FREQUENCIES_SQL),
    (BP.run_default_rate_by_category, BP.DEFAULT_RATE_BY_CATEGORY_SQL),
    (BP.run_histogram, BP.HISTOGRAM_SQL),
    (BP.run_density_by_class, BP.DENSITY_BY_CLASS_SQL),
    (BP.run_box_stats, BP.BOX_STATS_SQL),
    (BP.run_iqr_outliers, BP.IQR_OUTLIERS_SQL),
    (BP.run_class_feature_comparison, BP.CLASS_FEATURE_COMPARISON_SQL),
    (BP.run_default_rate_by_band, BP.DEFAULT_RATE_BY_BAND_SQL),
    (BP.run_correlation_matrix, BP.CORRELATION_MATRIX_SQL),
    (BP.run_target_correlation_rank, BP.TARGET_CORRELATION_RANK_SQL),
    (BP.run_validity_rule_counts, BP.VALIDITY_RULE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir, rel=1e-7)
