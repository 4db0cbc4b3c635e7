"""Request ingestion and validation on hand-built bodies (all made up for the tests)."""

from __future__ import annotations

import json
import math

import pytest
from loanlens.operators import quality as Q
from loanlens.sources import requests as RQ

# A made-up applicant whose numbers stand at limits of their ranges.
ROW_A = {
    "status_existing_checking_account": "A14", "duration_in_months": 72, "credit_history": "A30", "purpose": "A410",
    "credit_amount": 250, "savings_account_bonds": "A65", "present_employment_since": "A71",
    "installment_rate_pct_disposable_income": 4, "personal_status_sex": "A92", "other_debtors_guarantors": "A103",
    "present_residence_since": 1, "property": "A124", "age_years": 75, "other_installment_plans": "A142",
    "housing": "A153", "existing_credits_count": 4, "job": "A171", "people_liable_maintenance": 2,
    "telephone": "A192", "foreign_worker": "A202",
}


def _with(**changes):
    d = dict(ROW_A)
    for k, v in changes.items():
        if v is _DROP:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


_DROP = object()


def test_bad_fields_in_request_order(spark):
    df = spark.createDataFrame([(1, _with(job=173, age_years=_DROP)), (2, "")], "request_id long, body string").selectExpr(
        "*", "current_timestamp() AS received_at"
    )
    got = {r.request_id: r for r in RQ.ingest_json_applications(df).collect()}
    assert got[1].bad_fields == ["age_years", "job"] and got[1].body_ok
    assert got[2].bad_fields == [] and not got[2].body_ok


def test_decode_categories_matches_sql(spark, medium_dir):
    from loanlens.plans import modelling as MO
    from tests.oracle import assert_matches_sql

    assert_matches_sql(MO.run_decode_categories(spark, medium_dir), MO.DECODE_CATEGORIES_SQL, medium_dir)


def test_loan_table_matches_sql_and_refuses_missing_columns(spark, medium_dir):
    from loanlens.plans import modelling as MO
    from loanlens.sources import loan_book as LB
    from loanlens.sources.tables import table_path
    from tests.oracle import assert_matches_sql

    assert_matches_sql(MO.run_load_loan_table(spark, medium_dir), MO.LOAD_LOAN_TABLE_SQL, medium_dir)
    with pytest.raises(LB.MissingColumnsError):
        LB.load_loan_table(spark, table_path(medium_dir, "retail_loans"))


def test_partitioned_split_of_requests(spark, medium_dir):
    import tempfile

    from loanlens.sources.tables import Tables

    checked = Q.validate_requests(RQ.parse_requests(Tables(spark, medium_dir).score_requests))
    path = tempfile.mkdtemp(prefix="split-") + "/validated"
    valid, quarantine = Q.write_split(checked, path)
    n_valid = checked.filter("is_valid").count()
    assert valid.count() == n_valid and quarantine.count() == checked.count() - n_valid
    assert quarantine.filter("size(errors) = 0 OR body IS NULL").count() == 0
    assert Q.read_split(spark, path).schema["is_valid"].dataType.simpleString() == "boolean"
