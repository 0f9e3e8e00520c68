"""Check query plans for predicate pushdown, column pruning and a single shuffle across related operations."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from gridloom.plans import named_queries
from gridloom.session import overridden


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        with overridden(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            named_queries()[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, plan_of, monkeypatch):
    """Like ``plan_of``, but also capture the plan of every action triggered while building the query."""

    def wrap_with_explain(action):
        def wrapper(self, *args, **kwargs):
            getattr(self, "_df", self).explain()
            return action(self, *args, **kwargs)

        return wrapper

    actions = {
        type(spark.range(0)): ("checkpoint", "collect", "count"),
        DataFrameWriter: ("parquet", "csv"),
    }
    for cls, method_names in actions.items():
        for method_name in method_names:
            monkeypatch.setattr(
                cls, method_name, wrap_with_explain(getattr(cls, method_name))
            )
    return plan_of


def test_date_range_and_respondent_filters_are_pushed_down(plan_of):
    pushed_filters = plan_of("date_range_extract").split("PushedFilters")[1]
    assert all(
        expr in pushed_filters
        for expr in (
            "GreaterThanOrEqual(period",
            "LessThan(period",
            "EqualTo(respondent",
        )
    )


def test_hourly_profile_prunes_unused_columns(plan_of):
    assert (
        "ReadSchema: struct<period:timestamp_ntz,type_name:string,value:double>"
        in plan_of("hourly_profile")
    )


@pytest.mark.parametrize(
    "name",
    ["lag_features", "change_features", "chronological_split", "hourly_grid_fill"],
)
def test_plan_has_one_shuffle_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("- Exchange") == 1
    assert "Arrow" not in plan and "Python" not in plan


@pytest.mark.parametrize("name", ["outliers_iqr", "approx_percentile_rank"])
def test_global_statistics_do_not_shuffle_rows(plan_of, name):
    assert "- Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["single_sequence_features", "dashboard_request_profiles"]
)
def test_large_table_jobs_avoid_cross_joins_and_unaggregated_single_partition_shuffles(
    all_plans_of, cramped, name
):
    plans = all_plans_of(name)
    assert not any(node in plans for node in ("NestedLoop", "Cartesian"))
    nodes = [
        line
        for line in plans.splitlines()
        if not re.search(r"- (Project|Filter|Sort|Window) ", line)
    ]
    assert all(
        "Aggregate" in child
        for node, child in pairwise(nodes)
        if "SinglePartition" in node
    )


@pytest.mark.parametrize("name", ["lag_features"])
def test_scans_input_once_for_planning_and_once_for_execution(all_plans_of, name):
    assert len(re.findall(r"FileScan .*fuel_readings", all_plans_of(name))) == 2
