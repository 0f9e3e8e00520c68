"""Tests for batch job output and logging, including failure recovery and reruns."""

import csv
import logging
import re
from datetime import date, datetime
from functools import partial
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from gridloom.jobs.clean_files import clean_files, load_with_quarantine, read_cleaned
from gridloom.jobs.dashboard import refresh_dashboard
from gridloom.jobs.etl import run_etl
from gridloom.jobs.ingest import ingest_runs, raw_snapshots, read_snapshots
from gridloom.jobs.validate import (
    fill_and_report,
    flag_and_report,
    quarantine_invalid_readings,
)
from gridloom.plans.inputs import RAW_FUEL, load_raw_fuel
from gridloom.sources import batch_log
from gridloom.sources.filesystem import commit_json
from gridloom.sources.pages import pages_of
from gridloom.sources.tables import SCHEMAS, load_table
from gridloom.sources.zones import ZONES, Zones
from tests.support import plain_ingest
from tests.support.awkward_tables import at_hour, page_body, record
from tests.support.compare import assert_same_rows, collect_column


@pytest.fixture
def table(spark, awkward_dir):
    return partial(load_table, spark, awkward_dir)


def read_csv_rows(directory: Path) -> list[dict]:
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_rerun_overwrites_only_its_own_snapshot_even_if_empty(spark, table, tmp_path):
    def get_run_dirs():
        return {
            row.run_id: Path(row.folder)
            for row in raw_snapshots(spark, str(tmp_path)).current().collect()
        }

    ingest_runs(table("fetch_runs"), table("api_pages"), str(tmp_path))
    mtimes_before = get_file_mtimes(get_run_dirs()[0]), get_file_mtimes(
        get_run_dirs()[3]
    )
    body_col = F.when(F.expr("run_id = 1"), page_body(record(5, "99"))).when(
        F.expr("run_id = 2"), page_body()
    )
    reruns_df = table("fetch_runs").filter("run_id IN (1, 2, 3)")
    ingest_runs(
        reruns_df, table("api_pages").withColumn("body", body_col), str(tmp_path)
    )

    assert [
        row.value
        for row in read_snapshots(spark, str(tmp_path))
        .filter("run_id IN (1, 2)")
        .collect()
    ] == [99]
    (populated_csv,), (header_only_csv,) = (
        get_run_dirs()[run_id].glob("*.csv") for run_id in (1, 2)
    )
    assert (
        header_only_csv.read_text().splitlines()
        == populated_csv.read_text().splitlines()[:1]
    )
    assert (
        get_file_mtimes(get_run_dirs()[0]),
        get_file_mtimes(get_run_dirs()[3]),
    ) == mtimes_before
    assert (
        read_csv_rows(get_run_dirs()[0])[-1]["other_fields"]
        == '{"remark":"late","Zone":null}'
    )
    failure_reasons = {
        row.failure for row in spark.read.parquet(f"{tmp_path}/failed_runs").collect()
    }
    assert failure_reasons == {"missing_page", "http_error", "bad_body", "bad_period"}


def test_period_format_must_match_run_frequency(spark, tmp_path):
    periods = {
        "hourly": "2024-02-03T04",
        "daily": "2024-02-03",
        "monthly": "2024-02",
        "annual": "2024",
    }
    cases = list(
        enumerate(product(periods, [*periods.values(), "2024-13", "2024-02-30"]))
    )
    runs_df = spark.createDataFrame(
        [(n, at_hour(0), "A", freq, 5, 1) for n, (freq, _) in cases],
        SCHEMAS["fetch_runs"],
    )
    pages = [
        (n, 0, at_hour(0), 200, page_body(record(0, period=text)))
        for n, (_, text) in cases
    ]
    outcomes_df = ingest_runs(
        runs_df, spark.createDataFrame(pages, SCHEMAS["api_pages"]), str(tmp_path)
    )

    expected = {
        n: None if periods[freq] == text else "bad_period" for n, (freq, text) in cases
    }
    assert dict(outcomes_df.select("run_id", "failure").collect()) == expected
    period_starts = [
        datetime(2024, 2, 3, 4),
        datetime(2024, 2, 3),
        datetime(2024, 2, 1),
        datetime(2024, 1, 1),
    ]
    assert (
        collect_column(read_snapshots(spark, str(tmp_path)), "period", "run_id")
        == period_starts
    )


@pytest.mark.parametrize("stop_in", ZONES)
def test_etl_resumes_from_partially_written_zone(
    spark, table, awkward_dir, tmp_path, stop_in
):
    def fetch_pages(runs_df):
        requested_ids.append({run.run_id for run in runs_df.collect()})
        return pages_of(runs_df, table("api_pages"))

    def fail_before_commit(session, path, document):
        if path.endswith(f"/{stop_in}/_complete/1.json"):
            raise InterruptedError
        commit_json(session, path, document)

    zones = Zones(spark, str(tmp_path))
    requested_ids = []
    with patch.object(batch_log, "commit_json", fail_before_commit), pytest.raises(
        InterruptedError
    ):
        run_etl(table("fetch_runs"), fetch_pages, zones, runs_per_commit=14)
    committed_ids, ingested_ids = (
        {row.run_id for row in zones.ledger(zone).collect()}
        for zone in (stop_in, "raw")
    )
    uncommitted_ids = {
        row.run_id
        for row in spark.read.parquet(f"{tmp_path}/{stop_in}/batch=1").collect()
    }
    assert {0, 4} <= committed_ids and not uncommitted_ids & {
        row.run_id for row in zones.read(stop_in).collect()
    }
    with pytest.raises(LookupError):
        zones.snapshot(stop_in, run_id=min(uncommitted_ids))

    statuses = run_etl(table("fetch_runs"), fetch_pages, zones).toArrow()
    simulated_runs = plain_ingest.simulate_runs(awkward_dir)
    rows = [
        row | {"stamp": run["started_at"]}
        for run in simulated_runs
        for row in run["rows"]
    ]
    expected = [
        plain_ingest.with_calendar(row) for row in rows if plain_ingest.is_complete(row)
    ]
    assert_same_rows(zones.read("model_ready"), expected)
    assert requested_ids[-1] == {run["run_id"] for run in simulated_runs} - ingested_ids

    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(run_etl(table("fetch_runs"), fetch_pages, zones), statuses)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_snapshot_lookup_by_run_id_or_respondent_and_time(spark, table, tmp_path):
    zones = Zones(spark, str(tmp_path))
    run_etl(
        table("fetch_runs").filter("run_id < 5"),
        partial(pages_of, pages=table("api_pages")),
        zones,
    )

    def get_run_ids(**filters):
        return [row.run_id for row in zones.snapshot("raw", **filters).collect()]

    # Runs 0 and 3 started at hour 432, run 1 and the empty run 4 at hour 480, and run 2 at hour 528.
    assert (get_run_ids(run_id=1), get_run_ids(respondent="ZQNT")) == ([1] * 4, [2])
    assert (
        get_run_ids(respondent="ZQNT", at=at_hour(479)),
        get_run_ids(respondent="ZQNT", at=at_hour(480)),
    ) == ([3, 3], [])
    assert zones.snapshot("model_ready", 0).schema == zones.read("model_ready").schema
    with pytest.raises(LookupError):
        get_run_ids(respondent="ZQNT", at=at_hour(431))


def test_file_rejected_on_rerun_leaves_no_stale_rows(spark, table, tmp_path):
    cleaned_df = clean_files(table("raw_files"), str(tmp_path), "kept.csv")
    assert_same_rows(
        read_cleaned(spark, str(tmp_path), "kept.csv").select(cleaned_df.columns),
        cleaned_df.toArrow(),
    )
    invalid_file_df = (
        table("raw_files")
        .filter("file_id = 5")
        .withColumn("content", F.lit("period,value"))
    )
    clean_files(invalid_file_df, str(tmp_path), "kept.csv")
    expected = cleaned_df.filter("file_id != 5").toArrow()
    assert_same_rows(
        read_cleaned(spark, str(tmp_path), "kept.csv").select(cleaned_df.columns),
        expected,
    )


def test_cleaned_files_are_sorted_timestamped_and_audited(table, tmp_path):
    clean_files(table("raw_files"), str(tmp_path), "fuel")
    clean_files(table("raw_files"), str(tmp_path), "kept.csv")
    timestamped_dir, fixed_name_dir = sorted((tmp_path / "processed").iterdir())
    assert (
        re.fullmatch(r"fuel_\d{8}_\d{6}\.csv", timestamped_dir.name)
        and fixed_name_dir.name == "kept.csv"
    )
    periods = [
        row["period"] for row in read_csv_rows(*fixed_name_dir.glob("*/file_id=5"))
    ]
    assert periods == [
        "2024-03-08 05:00:00",
        "2024-03-09 00:00:00",
        "2024-03-09 00:00:00",
        "2024-03-10 02:00:00",
    ]
    assert {row["status"] for row in read_csv_rows(tmp_path / "audit/kept.csv")} == {
        "ok",
        "missing_column",
        "bad_period",
    }


def test_quarantined_records_preserve_original_fields(spark, table, tmp_path):
    records_df = load_with_quarantine(table("raw_files"), str(tmp_path))
    outputs = ("records", "quarantine", "rejected_files")
    valid_df, quarantined_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in outputs
    )
    assert valid_df.count() + quarantined_df.count() == records_df.count()
    assert quarantined_df.filter("file_id = 11").first().fields == [
        "1,204",
        "x",
        "ZQNT",
        "Gas",
        "2024-12-01",
    ]
    assert {row.file_id for row in rejected_df.collect()} == {0, 1, 3}


def test_union_of_valid_and_quarantined_readings_equals_input(spark, table, tmp_path):
    readings_df = table("fuel_readings")
    with pytest.raises(ValueError, match="type_name"):
        quarantine_invalid_readings(
            readings_df.drop("type_name"), table("fuel_types"), str(tmp_path)
        )
    quarantined_df = quarantine_invalid_readings(
        readings_df, table("fuel_types"), str(tmp_path)
    )
    valid_df = spark.read.parquet(f"{tmp_path}/readings/status=valid")
    assert_same_rows(
        valid_df.union(quarantined_df).select("reading_id"),
        readings_df.select("reading_id").toArrow(),
    )


def test_fill_logs_null_counts_before_and_after(spark, awkward_dir, caplog):
    readings_df = load_raw_fuel(spark, awkward_dir)
    with caplog.at_level(logging.INFO, "gridloom"):
        filled_df = fill_and_report(readings_df, RAW_FUEL, "forward_fill")
    nulls_before, nulls_after = (
        df.filter("value IS NULL").count() for df in (readings_df, filled_df)
    )
    assert f"{nulls_before} before and {nulls_after} after" in caplog.text


def test_dashboard_refresh_overwrites_previous_output(spark, table, tmp_path):
    day = date(2024, 2, 21)
    refresh_dashboard(table("fuel_readings"), str(tmp_path))
    profile_df = refresh_dashboard(table("fuel_readings"), str(tmp_path), day, day)
    assert {
        row.period.date() for row in spark.read.parquet(f"{tmp_path}/mix").collect()
    } == {day}
    flat_profile_df = (
        profile_df.filter("respondent = 'FLAT'")
        .select("n_readings", "date_from", "date_to")
        .distinct()
    )
    assert flat_profile_df.collect() == [(1, date(2024, 2, 20), date(2024, 2, 23))]


@pytest.mark.parametrize("method", ["iqr", "zscore"])
def test_outlier_count_is_logged(spark, caplog, method):
    with caplog.at_level(logging.INFO, "gridloom"):
        flag_and_report(
            spark.range(100).selectExpr("double(if(id < 2, 1000, id % 5)) AS value"),
            method,
        )
    assert f"Outliers by {method}: 2" in caplog.text
