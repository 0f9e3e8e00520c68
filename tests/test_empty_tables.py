"""Tests that every query accepts empty tables and only summary queries return rows."""

import pytest

from gridloom.plans import named_queries

SUMMARY_ROWS = {
    "null_profile": 9,
    "describe_cleaned": 17,
    "approx_distinct_readings": 1,
}


@pytest.mark.parametrize("name", named_queries())
def test_query_accepts_empty_tables(spark, empty_dir, name):
    assert len(named_queries()[name](spark, empty_dir).collect()) == SUMMARY_ROWS.get(
        name, 0
    )
