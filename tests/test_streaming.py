"""Check that streaming jobs match batch results regardless of arrival order or mid-batch failures."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from gridloom.sources import batch_log, merged_table
from gridloom.sources.filesystem import commit_json
from gridloom.sources.tables import load_table
from gridloom.streaming.demand import CurrentDemand, DemandFeatures, ForecastErrors
from gridloom.streaming.fuel import (
    HourlyProfile,
    OutlierAlerts,
    PeriodMix,
    ReportingSessions,
)
from gridloom.streaming.landing import CleanReadings, PageIngest
from tests.support import plain_ingest
from tests.support.compare import assert_same_rows

JOBS = {
    "stream_clean_readings": CleanReadings,
    "stream_current_demand": CurrentDemand,
    "stream_window_features": DemandFeatures,
    "stream_forecast_errors": ForecastErrors,
    "stream_period_mix": PeriodMix,
    "stream_hourly_profile": HourlyProfile,
    "stream_reporting_sessions": ReportingSessions,
    "stream_outlier_alerts": OutlierAlerts,
}


def fail_after(action):
    def wrapper(*args):
        action(*args)
        raise InterruptedError

    return wrapper


def run_with_failures(job, df, in_first_batch, landing_dir):
    """Process two micro-batches, failing the second after its first commit and after its last before it succeeds."""
    df.filter(in_first_batch).write.parquet(landing_dir)
    job.catch_up(landing_dir)
    df.filter(~in_first_batch).write.mode("append").parquet(landing_dir)
    with (
        patch.object(batch_log, "commit_json", fail_after(commit_json)),
        patch.object(merged_table, "commit_json", fail_after(commit_json)),
        pytest.raises(StreamingQueryException),
    ):
        job.catch_up(landing_dir)
    with patch.object(job, "process", fail_after(job.process)), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up(landing_dir)
    job.catch_up(landing_dir)


def test_each_page_is_ingested_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    job = PageIngest(spark, f"{tmp_path}/job")
    pages_df = load_table(spark, awkward_dir, job.table)
    run_with_failures(
        job, pages_df, F.expr("_metadata.row_index % 2 = 0"), f"{tmp_path}/landing"
    )

    expected_quarantine, n_records = [], 0
    for (run_id, offset), page in plain_ingest.read_pages(awkward_dir).items():
        if isinstance(page, str) or plain_ingest.has_bad_period(page):
            reason = page if isinstance(page, str) else "bad_period"
            expected_quarantine.append(
                {"run_id": run_id, "page_offset": offset, "reason": reason}
            )
        else:
            n_records += len(page)
    assert_same_rows(job.quarantine.read(), expected_quarantine)
    assert job.result().count() == n_records
