"""Tests comparing the JSON and CSV queries with a row-by-row Python reference implementation."""

import math
from datetime import date

import numpy as np

from gridloom.plans.history.queries import merge_fetches_into_current
from gridloom.plans.ingest import queries
from gridloom.plans.streams.queries import stream_page_ingest
from gridloom.sources.tables import SOURCE_FIELDS
from tests.support import plain_ingest as plain
from tests.support.compare import assert_same_rows, table_rows
from tests.support.plain_arima import check_first_order_fit


def read_valid_pages(data_dir):
    return {
        key: records
        for key, records in plain.read_pages(data_dir).items()
        if isinstance(records, list)
    }


def test_raw_snapshots_contain_records_from_successful_runs(spark, data_dir):
    expected = [row for run in plain.simulate_runs(data_dir) for row in run["rows"]]
    assert_same_rows(queries.ingest_api_to_raw(spark, data_dir), expected)


def test_flattened_pages_preserve_raw_text(spark, data_dir):
    expected = [
        {"run_id": run_id, "page_offset": offset, "record_no": record_no}
        | {name: record.get(field) for name, field in SOURCE_FIELDS.items()}
        | {"new_fields": sorted(set(record) - set(SOURCE_FIELDS.values()))}
        for (run_id, offset), records in read_valid_pages(data_dir).items()
        for record_no, record in enumerate(records)
    ]
    assert_same_rows(queries.json_page_flatten(spark, data_dir), expected)


def test_overlap_audit_counts_duplicates_across_pages(spark, data_dir):
    pages, expected = plain.read_pages(data_dir), []
    for run in table_rows(data_dir, "fetch_runs"):
        run_pages = [
            records for (run_id, _), records in pages.items() if run_id == run["run_id"]
        ]
        valid_pages, occurrences = [
            records for records in run_pages if isinstance(records, list)
        ], {}
        for page_index, records in enumerate(valid_pages):
            for record in records:
                reading_key = record.get("period"), record.get("type-name")
                occurrences.setdefault(reading_key, []).append(
                    (page_index, record.get("value"))
                )
        duplicates = [
            entries
            for key, entries in occurrences.items()
            if None not in key and len(dict(entries)) > 1
        ]
        counts = {
            "n_pages": len(run_pages),
            "n_bad_pages": len(run_pages) - len(valid_pages),
            "n_records": sum(map(len, valid_pages)),
        }
        n_conflicting = sum(
            len({value for _, value in entries}) > 1 for entries in duplicates
        )
        expected.append(
            run
            | counts
            | {"n_overlapping": len(duplicates), "n_conflicting": n_conflicting}
        )
    assert_same_rows(queries.page_overlap_audit(spark, data_dir), expected)


def test_model_ready_zone_contains_complete_records(spark, data_dir):
    rows = (
        row
        for run in plain.simulate_runs(data_dir)
        for row in run["rows"]
        if plain.is_complete(row)
    )
    assert_same_rows(
        queries.etl_zones(spark, data_dir), [plain.with_calendar(row) for row in rows]
    )


def test_etl_reports_status_for_every_run(spark, data_dir):
    def get_status(run):
        if run["failure"]:
            return {"status_code": 500}
        rows = run["rows"]
        return {
            "status_code": 200,
            "raw_rows": len(rows),
            "cleaned_rows": sum(map(plain.is_complete, rows)),
        }

    result_df = queries.etl_run_status(spark, data_dir).where("message != ''")
    assert_same_rows(
        result_df.drop("message"),
        [run | get_status(run) for run in plain.simulate_runs(data_dir)],
    )


def test_resumed_etl_produces_complete_snapshots(spark, data_dir):
    expected = []
    for run in (run for run in plain.simulate_runs(data_dir) if not run["failure"]):
        for zone in ("raw", "processed", "model_ready"):
            rows = [
                row for row in run["rows"] if zone == "raw" or plain.is_complete(row)
            ]
            periods = [row["period"] for row in rows if row["period"]]
            metrics = {
                "zone": zone,
                "n_rows": len(rows),
                "value_sum": sum(row["value"] or 0.0 for row in rows),
            }
            period_range = {
                "first_period": min(periods, default=None),
                "last_period": max(periods, default=None),
            }
            expected.append(run | metrics | period_range)
    assert_same_rows(queries.etl_resume_after_stop(spark, data_dir), expected)


def test_streamed_pages_are_ingested_exactly_once(spark, data_dir):
    expected = [
        {"run_id": run_id, "page_offset": offset, "record_no": record_no}
        | plain.to_typed_record(record)
        for (run_id, offset), records in read_valid_pages(data_dir).items()
        if not plain.has_bad_period(records)
        for record_no, record in enumerate(records)
    ]
    assert_same_rows(stream_page_ingest(spark, data_dir), expected)


def test_fetched_runs_are_upserted_into_current_readings(spark, data_dir):
    candidates = [
        row | {"source": "stored", "rank": (row["fetched_at"], 0, row["reading_id"])}
        for row in table_rows(data_dir, "fuel_readings")
    ]
    for run in plain.simulate_runs(data_dir):
        metadata = {
            "source": "api",
            "respondent": run["respondent"],
            "fetched_at": run["started_at"],
        }
        candidates += [
            row | metadata | {"rank": (run["started_at"], 1, run["run_id"])}
            for row in run["rows"]
        ]
    valid_rows = [
        row
        for row in candidates
        if plain.is_complete(row) and math.isfinite(row["value"])
    ]
    valid_rows.sort(key=lambda row: row["rank"])
    latest_by_key = {
        (row["respondent"], row["type_name"], row["period"]): row for row in valid_rows
    }
    assert_same_rows(
        merge_fetches_into_current(spark, data_dir), list(latest_by_key.values())
    )


def test_cleaned_files_contain_complete_records(spark, data_dir):
    expected = [
        plain.with_calendar(row) | {"file_id": file_id}
        for file_id, header, records in plain.read_files(data_dir)
        for row in plain.clean_file(header, records)[1]
    ]
    assert_same_rows(queries.clean_raw_files(spark, data_dir), expected)


def test_cleaning_audit_reports_status_and_counts_per_file(spark, data_dir):
    expected = []
    for file_id, header, records in plain.read_files(data_dir):
        status, rows = plain.clean_file(header, records)
        audit_row = {
            "file_id": file_id,
            "status": status,
            "rows_before": len(records),
            "columns_before": len(header),
        }
        expected.append(
            audit_row
            | ({"rows_after": len(rows), "columns_after": 19} if status == "ok" else {})
        )
    assert_same_rows(queries.cleaning_audit(spark, data_dir), expected)


def test_csv_scan_reports_first_error_per_record(spark, data_dir):
    def parse_record(header, record):
        fields = plain.named_fields(header, record)
        period = plain.to_period(fields.get("period"), plain.FILE_FORMATS)
        value = plain.to_number(fields.get("value"))
        error_flags = {
            "wrong_width": len(record) != len(header),
            "bad_period": "period" in fields and period is None,
            "bad_value": "value" in fields and value is None,
        }
        error = next((name for name, failed in error_flags.items() if failed), None)
        return fields | {
            "period": period,
            "type_name": fields.get("type-name"),
            "value": value,
            "problem": error,
        }

    expected = [
        parse_record(header, record) | {"file_id": file_id, "record_no": record_no}
        for file_id, header, records in plain.read_files(data_dir)
        if {"period", "value"} <= set(header)
        for record_no, record in enumerate(records, start=1)
    ]
    assert_same_rows(queries.csv_scan_quarantine(spark, data_dir), expected)


def snapshots_in_order(data_dir):
    runs = [run for run in plain.simulate_runs(data_dir) if not run["failure"]]
    runs.sort(key=lambda run: (run["started_at"], run["run_id"]))
    return [
        run | {"rows": list(filter(plain.is_complete, run["rows"]))} for run in runs
    ]


def test_dashboard_uses_latest_snapshot_per_respondent(spark, data_dir):
    expected = []
    for run in {
        run["respondent"]: run for run in snapshots_in_order(data_dir)
    }.values():
        dates = [row["period"].date() for row in run["rows"]]
        groups = {}
        for row in run["rows"]:
            groups.setdefault((row["type_name"], row["period"].hour), []).append(
                row["value"]
            )
        for (type_name, hour), values in groups.items():
            metrics = {
                "type_name": type_name,
                "hour": hour,
                "n_readings": len(values),
                "avg_value": np.mean(values),
            }
            expected.append(
                run | metrics | {"date_from": min(dates), "date_to": max(dates)}
            )
    assert_same_rows(queries.etl_to_dashboard(spark, data_dir), expected)


def test_requests_use_snapshot_as_of_request_time(spark, data_dir):
    runs, expected = snapshots_in_order(data_dir), []
    for request in table_rows(data_dir, "dashboard_requests"):
        prior_runs = [
            r
            for r in runs
            if r["respondent"] == request["respondent"]
            and r["started_at"] <= request["requested_at"]
        ]
        run = prior_runs[-1] if prior_runs else {"run_id": None, "rows": []}
        date_from, date_to = (
            request["date_from"] or date.min,
            request["date_to"] or date.max,
        )
        rows = [
            row for row in run["rows"] if date_from <= row["period"].date() <= date_to
        ]
        periods = sorted(row["period"] for row in rows) or [None]
        metrics = {"n_rows": len(rows), "value_sum": sum(row["value"] for row in rows)}
        expected.append(
            request
            | run
            | metrics
            | {"first_period": periods[0], "last_period": periods[-1]}
        )
    assert_same_rows(queries.snapshot_as_of(spark, data_dir), expected)


def test_forecasts_use_latest_value_from_overlapping_snapshots(spark, data_dir):
    series = {}
    for run in snapshots_in_order(data_dir):
        for row in run["rows"]:
            series.setdefault((run["respondent"], row["type_name"]), {})[
                row["period"]
            ] = row["value"]
    result_pdf = (
        queries.etl_to_forecast(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("period")
    )
    forecasts_by_series = dict(iter(result_pdf.groupby(["respondent", "type_name"])))
    for key, values in series.items():
        train, test = np.split(
            np.array([values[period] for period in sorted(values)]),
            [len(values) * 4 // 5],
        )
        if len(train) >= 10 and len(set(train)) > 1:
            forecast_pdf = forecasts_by_series.pop(key)
            assert (
                list(zip(forecast_pdf["period"], forecast_pdf["actual"]))
                == sorted(values.items())[len(train) :]
            )
            expected = check_first_order_fit(
                train, *forecast_pdf[["ar", "ma"]].iloc[0], len(test)
            )[2]
            np.testing.assert_allclose(forecast_pdf["forecast"], expected, atol=1e-6)
    assert not forecasts_by_series
