"""Check that per-task memory, input size and disk usage stay bounded as the table grows."""

import gc
import re
import weakref
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from gridloom.operators.cuts import repartition_if_groups_fit
from gridloom.operators.rolling import moving_statistics
from gridloom.plans import named_queries
from gridloom.plans.inputs import (
    RAW_FUEL,
    load_fuel_table,
    load_latest_fuel,
    load_raw_fuel,
)
from gridloom.session import BLOCK_ROWS_KEY, overridden
from gridloom.sources.batch_log import BatchLog
from gridloom.streaming.fuel import HourlyProfile, OutlierAlerts, ReportingSessions
from gridloom.streaming.landing import CleanReadings

N_ROWS = 2000


def spy_on(target, method_name):
    return patch.object(
        target, method_name, autospec=True, side_effect=getattr(target, method_name)
    )


def write_readings(spark, output_dir, series_length):
    """Write synthetic fuel and demand tables with ``series_length`` hourly rows per series and a few nulls."""
    df = spark.range(N_ROWS, numPartitions=1).selectExpr(
        "id AS reading_id",
        "id AS demand_id",
        "timestamp_ntz'2024-03-01' AS fetched_at",
        f"timestamp_ntz'2023-01-01' + INTERVAL 1 HOUR * (id % {series_length}) AS period",
        f"'R' || id DIV {series_length} AS respondent",
        "'Gas' AS type_name",
        "if(id % 700 = 599, NULL, double(1 + id * id % 97)) AS value",
    )
    for table in ("fuel_readings", "demand_readings"):
        df.write.parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def long_series(spark, tmp_path_factory):
    return write_readings(spark, tmp_path_factory.mktemp("long"), N_ROWS)


@pytest.fixture(scope="module")
def short_series(spark, tmp_path_factory):
    return write_readings(spark, tmp_path_factory.mktemp("short"), 10)


def test_unsplit_series_keep_planned_partition_count(spark, short_series):
    readings_df = load_raw_fuel(spark, short_series)
    with overridden(spark, {BLOCK_ROWS_KEY: 5}):
        repartitioned_df = (
            RAW_FUEL.planned_for(readings_df)
            .left_whole()
            .blocks(readings_df)
            .spread(readings_df)
        )
    assert repartitioned_df.rdd.getNumPartitions() >= N_ROWS / 20


def max_buffered_rows(spark, name, data_dir):
    """Return the peak number of rows buffered by a query's first ``mapInArrow`` function, given 50-row batches."""
    with spy_on(type(spark.range(0)), "mapInArrow") as map_in_arrow:
        named_queries()[name](spark, data_dir)
    input_df, map_func = map_in_arrow.call_args_list[0].args[:2]
    table = input_df.toArrow().combine_chunks()
    buffered_counts = [0]
    results = []

    def iter_batches():
        for batch in table.to_batches(50):
            buffered_counts.append(buffered_counts[-1] + len(batch))
            yield batch

    for result in map_func(iter_batches()):
        buffered_counts.append(buffered_counts[-1] - len(result))
        results.append(result)
    assert len(table) > 0.99 * N_ROWS
    assert pa.Table.from_batches(results).equals(
        pa.Table.from_batches(map_func(iter(table.to_batches())))
    )
    return max(buffered_counts)


def test_single_sequence_features_buffer_one_batch_at_a_time(spark, long_series):
    assert max_buffered_rows(spark, "single_sequence_features", long_series) == 50


def test_rolling_features_buffer_one_batch_at_a_time(spark, long_series):
    assert max_buffered_rows(spark, "rolling_features", long_series) == 50


def test_moving_statistics_releases_arrays_without_gc():
    values = np.arange(200.0)
    values_ref = weakref.ref(values)
    gc.disable()
    try:
        moving_statistics(values, [("mean", 24), ("max", 168)])
        del values
        assert values_ref() is None
    finally:
        gc.enable()


def test_feature_refresh_buffers_one_batch_at_a_time(spark, long_series):
    assert max_buffered_rows(spark, "incremental_feature_refresh", long_series) == 50


@pytest.fixture
def plan_for_blocks_of_50(spark, capsys):
    def explain(name, data_dir):
        with overridden(spark, {BLOCK_ROWS_KEY: 50}):
            named_queries()[name](spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


def assert_one_shuffle_into_a_task_per_block(plan):
    (n_partitions,) = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    assert int(n_partitions) == pytest.approx(N_ROWS / 50, rel=0.2)


def test_decomposition_partitions_scale_with_row_count(
    plan_for_blocks_of_50, short_series
):
    assert_one_shuffle_into_a_task_per_block(
        plan_for_blocks_of_50("seasonal_decomposition", short_series)
    )


def test_fill_score_partitions_scale_with_row_count(
    plan_for_blocks_of_50, short_series
):
    assert_one_shuffle_into_a_task_per_block(
        plan_for_blocks_of_50("fill_strategy_scores", short_series)
    )


def test_long_series_deduplication_sorts_one_block_per_task(spark, long_series, capsys):
    with overridden(spark, {BLOCK_ROWS_KEY: 50}):
        load_latest_fuel(spark, long_series).rows.explain()
    plan = capsys.readouterr().out
    assert_one_shuffle_into_a_task_per_block(plan)
    assert "Sort" not in plan.split("Exchange")[1]


@pytest.mark.parametrize(
    "job_type", [CleanReadings, HourlyProfile, OutlierAlerts, ReportingSessions]
)
def test_replay_uses_concurrent_output_writers_to_avoid_sorting(
    spark, long_series, tmp_path, job_type
):
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def record_limit_and_write(writer, path):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_write(writer, path)

    job = job_type(spark, str(tmp_path))
    with (
        patch.object(DataFrameWriter, "parquet", record_limit_and_write),
        patch.object(job, "catch_up"),
        patch.object(job, "result"),
    ):
        job.replay(load_fuel_table(spark, long_series), "reading_id", deliveries=3)
    assert writer_limits == [4]
    ids_by_batch = [
        pq.read_table(f"{tmp_path}/landing/{batch_id}")["reading_id"].to_pylist()
        for batch_id in range(3)
    ]
    assert [reading_id for ids in ids_by_batch for reading_id in sorted(ids)] == list(
        range(N_ROWS)
    )


def test_autocorrelation_partitions_scale_with_row_count(
    plan_for_blocks_of_50, short_series
):
    plan = plan_for_blocks_of_50("series_autocorrelation", short_series)
    assert_one_shuffle_into_a_task_per_block(plan.split("FlatMapGroupsInArrow")[1])


def test_split_series_alert_partitions_scale_with_row_count(
    spark, long_series, tmp_path, capsys
):
    job = OutlierAlerts(spark, str(tmp_path))
    readings_df = load_fuel_table(spark, long_series).selectExpr(
        "reading_id",
        "respondent",
        "type_name",
        "period",
        "if(reading_id = 1500, 1e6, value) AS value",
    )
    with overridden(spark, {BLOCK_ROWS_KEY: 10}), spy_on(BatchLog, "append") as append:
        job.process(job.transform(readings_df), 0)
    append.call_args_list[0].args[1].explain()
    (n_partitions,) = re.findall(
        r"Exchange hashpartitioning\(.*_block.*, (\d+)\)", capsys.readouterr().out
    )
    assert int(n_partitions) == pytest.approx(N_ROWS / 40, rel=0.2)
    assert job.result().select("reading_id", "n_history").collect() == [(1500, 1498)]


@pytest.mark.parametrize("tables", ["short_series", "long_series"])
def test_deduplication_caps_shuffle_partitions_for_few_large_input_partitions(
    spark, request, capsys, tables
):
    with overridden(spark, {BLOCK_ROWS_KEY: 5}):
        load_latest_fuel(spark, request.getfixturevalue(tables)).rows.explain()
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
    ) == ["200"]


def test_many_small_input_partitions_are_repartitioned_to_one_block_per_task(spark):
    with overridden(spark, {BLOCK_ROWS_KEY: 5}):
        _, n_partitions = repartition_if_groups_fit(
            spark.range(N_ROWS, numPartitions=200), ["id"]
        )
    assert n_partitions == N_ROWS / 5
