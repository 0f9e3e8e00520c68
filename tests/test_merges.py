"""Tests that merges and streaming batches read, recompute and write only the affected keys and partitions."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from gridloom.jobs.current import refresh_features, upsert_snapshots
from gridloom.operators.versions import FUEL_KEY, FUEL_VERSION
from gridloom.operators.windows import WindowFeatures
from gridloom.plans.inputs import FUEL
from gridloom.session import BLOCK_ROWS_KEY, BROADCAST_ROWS_KEY, overridden
from gridloom.sources.merged_table import PartitionLayout, MergedTable
from gridloom.streaming.demand import ForecastErrors
from gridloom.streaming.fuel import PeriodMix
from tests.support.awkward_tables import at_hour

WEEKLY = PartitionLayout(days=7)
LAG_2 = WindowFeatures(lags=[2])


@pytest.fixture
def readings(spark):
    """Return 500 hourly readings for each of six respondents, with the hour index as the value."""
    return spark.range(3000).selectExpr(
        "id AS reading_id",
        "timestamp_ntz'2024-04-01' AS fetched_at",
        f"timestamp_ntz'{at_hour(0)}' + INTERVAL 1 HOUR * (id % 500) AS period",
        "'R' || id DIV 500 AS respondent",
        "'Gas' AS type_name",
        "double(id % 500) AS value",
    )


def make_revision(readings, hour):
    return readings.filter(f"reading_id = {hour}").withColumns(
        {"reading_id": F.lit(10**12), "value": F.lit(0.5)}
    )


def partitions_in(files):
    return {int(file.split("/")[-2].removeprefix("part=")) for file in files}


def spy_on(method):
    return patch.object(
        MergedTable, method, autospec=True, side_effect=getattr(MergedTable, method)
    )


def test_single_row_upsert_rewrites_one_partition_and_is_idempotent(
    spark, readings, tmp_path
):
    table = MergedTable(spark, str(tmp_path), WEEKLY)
    revision_df = make_revision(readings, 300)
    upsert_snapshots(table, readings)
    files_before = set(table.read().inputFiles())
    assert (
        len({partition % WEEKLY.buckets for partition in partitions_in(files_before)})
        > 1
    )

    upsert_snapshots(table, revision_df)
    assert partitions_in(
        files_before ^ set(table.read().inputFiles())
    ) == WEEKLY.partitions_of(revision_df)
    assert (table.read().count(), table.read().filter("value = 0.5").count()) == (
        3000,
        1,
    )

    paths_before_replay = set(tmp_path.rglob("*"))
    for replayed_df in (revision_df, readings):
        upsert_snapshots(table, replayed_df)
    assert (
        set(tmp_path.rglob("*")) == paths_before_replay
        and table.superseded_folders() == []
    )

    table.upsert(table.read(), FUEL_KEY, batch_id=4)
    assert table.has_applied(4) and not table.has_applied(5)
    assert [folder.split("/")[-1][:3] for folder in table.superseded_folders()] == [
        "v1-",
        "v2-",
    ]


@pytest.mark.parametrize(
    ("job_type", "time", "expected"),
    [
        (PeriodMix, "period", [at_hour(300)]),
        (ForecastErrors, "day", [at_hour(300).date(), at_hour(324).date()]),
    ],
)
def test_single_row_batch_recomputes_only_affected_keys(
    spark, readings, tmp_path, job_type, time, expected
):
    def process_batch(batch_df, batch_id):
        job.process(
            job.transform(batch_df.withColumn("demand_id", F.col("reading_id"))),
            batch_id,
        )

    job = job_type(spark, str(tmp_path), partition_days=7)
    process_batch(readings, 0)
    files_before = set(job.result().inputFiles())
    with spy_on("upsert") as upsert_spy:
        process_batch(make_revision(readings, 300), 1)
    assert sorted(
        upsert_spy.call_args.args[1].select("respondent", time).collect()
    ) == [("R0", key) for key in expected]
    assert len(partitions_in(files_before ^ set(job.result().inputFiles()))) == 1

    paths_before_replay = set(tmp_path.rglob("*"))
    for batch_id in (1, 2):
        process_batch(make_revision(readings, 300), batch_id)
    assert set(tmp_path.rglob("*")) == paths_before_replay


def test_refresh_reads_one_bucket_from_revision_onward_and_is_idempotent(
    spark, readings, tmp_path
):
    table = MergedTable(spark, str(tmp_path), WEEKLY)
    revision_df = make_revision(readings, 300)
    refresh_features(table, readings, FUEL, FUEL_VERSION, LAG_2)
    with spy_on("read") as read_spy:
        for _ in range(2):
            refresh_features(table, revision_df, FUEL, FUEL_VERSION, LAG_2)
    expected_partitions = WEEKLY.partitions_of(
        readings.filter("reading_id BETWEEN 300 AND 499")
    )
    assert (
        set().union(*(call.args[1] for call in read_spy.call_args_list))
        == expected_partitions
    )
    assert table.version() == 2
    updated_df = table.read().filter("updated_in = 2").select("value", "value_lag_2")
    assert sorted(updated_df.collect()) == [(0.5, 298), (302, 0.5)]


def test_refresh_lookback_spans_long_gap(spark, readings, tmp_path):
    table = MergedTable(spark, str(tmp_path), WEEKLY)
    for batch_df in (readings.filter("value < 10"), make_revision(readings, 499)):
        refresh_features(table, batch_df, FUEL, FUEL_VERSION, LAG_2)
    assert table.read().filter("inserted_in = 2").select(
        "value", "value_lag_2"
    ).collect() == [(0.5, 8)]


def test_partition_layout_mismatch_raises(spark, readings, tmp_path):
    upsert_snapshots(MergedTable(spark, str(tmp_path), WEEKLY), readings)
    with pytest.raises(ValueError, match="partitioned by"):
        upsert_snapshots(
            MergedTable(spark, str(tmp_path), PartitionLayout(days=7, buckets=2)),
            readings,
        )


def test_interrupted_merge_preserves_last_committed_version(spark, readings, tmp_path):
    table = MergedTable(spark, str(tmp_path))
    upsert_snapshots(table, readings)
    with patch(
        "gridloom.sources.merged_table.commit_json", side_effect=InterruptedError
    ):
        with pytest.raises(InterruptedError):
            upsert_snapshots(table, make_revision(readings, 300))
    assert (
        table.version(),
        table.read().count(),
        table.read().filter("value = 0.5").count(),
    ) == (1, 3000, 0)


def test_large_lookup_and_aggregation_share_one_shuffle_sized_by_row_count(
    spark, readings, tmp_path, capsys
):
    table = MergedTable(spark, str(tmp_path))
    key_cols = ["respondent", "period"]
    readings = readings.withColumn("respondent", F.nullif("respondent", F.lit("R0")))
    upsert_snapshots(table, readings)
    lookup_keys_df = readings.filter("value < 100").select(*key_cols)
    with overridden(spark, {BLOCK_ROWS_KEY: 50, BROADCAST_ROWS_KEY: 10}):
        totals_df = (
            table.lookup(lookup_keys_df.union(lookup_keys_df))
            .groupBy(*key_cols)
            .sum("value")
        )
    totals_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert totals_df.rdd.getNumPartitions() >= 3000 / 200
    assert totals_df.count() == 600
    assert set(totals_df.collect()) == set(
        readings.filter("value < 100").select(*key_cols, "value").collect()
    )


def test_snapshot_upsert_shuffles_once_without_checkpointing(
    spark, readings, tmp_path, capsys
):
    table = MergedTable(spark, str(tmp_path))
    upsert_snapshots(table, readings.filter("value < 300"))
    refetched_df = readings.filter("value >= 200").withColumn(
        "fetched_at", F.expr("fetched_at + INTERVAL 1 DAY")
    )
    with spy_on("_commit") as commit_spy, patch.object(
        type(readings), "checkpoint", side_effect=AssertionError
    ):
        upsert_snapshots(table, refetched_df)
    commit_spy.call_args.args[2].explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    expected_df = (
        readings.filter("value < 200")
        .unionByName(refetched_df)
        .select(*table.read().columns)
    )
    assert sorted(table.read().collect()) == sorted(expected_df.collect())


def test_upsert_keeps_latest_version_of_skewed_key(spark, readings, tmp_path, cramped):
    table = MergedTable(spark, str(tmp_path))
    skewed_df = readings.withColumns(
        {"respondent": F.lit("R0"), "period": F.col("fetched_at")}
    )
    for batch_filter in ("reading_id < 1000", "true", "reading_id < 2000"):
        upsert_snapshots(table, skewed_df.filter(batch_filter))
    assert (table.version(), table.read().select("reading_id").collect()) == (
        2,
        [(2999,)],
    )


def test_stale_batch_compares_versions_only_for_its_respondents(
    spark, readings, tmp_path
):
    table = MergedTable(spark, str(tmp_path), PartitionLayout(buckets=1))
    readings = readings.withColumn("respondent", F.nullif("respondent", F.lit("R0")))
    upsert_snapshots(table, readings)
    with spy_on("_newest") as newest_spy:
        upsert_snapshots(table, readings.filter("respondent IS NULL"))
    shuffled_df = newest_spy.call_args.args[1]
    assert "value" not in shuffled_df.columns
    assert (shuffled_df.count(), table.version()) == (2 * 500, 1)

    upsert_snapshots(table, make_revision(readings, 300))
    assert (table.read().count(), table.read().filter("value = 0.5").count()) == (
        3000,
        1,
    )
