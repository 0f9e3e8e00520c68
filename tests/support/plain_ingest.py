"""A record-by-record reference implementation of ingestion, using the standard library's JSON and CSV parsers."""

import csv
import io
import json
import math
from datetime import datetime

from tests.support.compare import table_rows

API_FORMATS = ("%Y-%m-%dT%H",)
FILE_FORMATS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H", "%Y-%m-%d")


def to_number(text: str | None) -> float | None:
    if not text or set(text) - set("0123456789+-.eE "):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def to_period(text: str | None, formats: tuple[str, ...]) -> datetime | None:
    for fmt in formats:
        try:
            if text and datetime.strptime(text, fmt).strftime(fmt) == text:
                return datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


def with_calendar(row: dict) -> dict:
    """Return the reading with the processed zone's calendar features added."""
    ts = row["period"]
    features = {
        "hour": ts.hour,
        "day_of_week": ts.weekday(),
        "day_of_month": ts.day,
        "month": ts.month,
    }
    for name, phase in (
        ("hour", ts.hour / 24),
        ("day", ts.weekday() / 7),
        ("month", ts.month / 12),
    ):
        features |= {
            f"{name}_sin": math.sin(math.tau * phase),
            f"{name}_cos": math.cos(math.tau * phase),
        }
    features |= {
        "quarter": (ts.month + 2) // 3,
        "year": ts.year,
        "is_weekend": int(ts.weekday() >= 4),
    }
    features |= {
        "is_business_hour": int(8 <= ts.hour <= 17),
        "is_peak_hour": int(16 <= ts.hour <= 20),
    }
    return (
        row
        | features
        | {"season": ("winter", "spring", "summer", "fall")[ts.month % 12 // 3]}
    )


def is_complete(row: dict) -> bool:
    return None not in (row["period"], row["type_name"], row["value"])


def read_pages(data_dir: str) -> dict[tuple[int, int], list[dict] | str]:
    """Return each page's records or failure reason, keyed by ``(run_id, page_offset)``."""

    def parse_page(page: dict) -> list[dict] | str:
        if page["http_status"] >= 400:
            return "http_error"
        try:
            records = json.loads(page["body"], parse_int=str, parse_float=str)[
                "response"
            ]["data"]
        except (TypeError, KeyError, ValueError):
            return "bad_body"
        return (
            [r if isinstance(r, dict) else {} for r in records]
            if isinstance(records, list)
            else "bad_body"
        )

    return {
        (page["run_id"], page["page_offset"]): parse_page(page)
        for page in table_rows(data_dir, "api_pages")
    }


def to_typed_record(record: dict) -> dict:
    return {
        "period": to_period(record.get("period"), API_FORMATS),
        "respondent": record.get("respondent"),
        "type_name": record.get("type-name"),
        "value": to_number(record.get("value")),
    }


def has_bad_period(records: list[dict]) -> bool:
    return any(
        record.get("period") is not None and to_typed_record(record)["period"] is None
        for record in records
    )


def simulate_runs(data_dir: str) -> list[dict]:
    """Replay each fetch run and return it with its ``failure``, typed ``rows`` and, on success, ``pages_read``."""
    pages = read_pages(data_dir)

    def replay_run(run: dict) -> dict:
        rows, records, n_pages = [], [], 0
        while n_pages < run["max_pages"]:
            offset = n_pages * run["page_length"]
            page = pages.get((run["run_id"], offset), "missing_page")
            if isinstance(page, str):
                return {"failure": page, "rows": []}
            rows += [
                to_typed_record(r) | {"run_id": run["run_id"], "position": offset + n}
                for n, r in enumerate(page)
            ]
            records, n_pages = records + page, n_pages + 1
            if len(page) < run["page_length"]:
                break
        if has_bad_period(records):
            return {"failure": "bad_period", "rows": []}
        return {"failure": None, "pages_read": n_pages, "rows": rows}

    return [run | replay_run(run) for run in table_rows(data_dir, "fetch_runs")]


def read_files(data_dir: str) -> list[tuple[int, list[str], list[list[str]]]]:
    """Parse each raw CSV file into a ``(file_id, header, records)`` tuple."""
    files = []
    for file in table_rows(data_dir, "raw_files"):
        header, *records = [
            line
            for line in csv.reader(io.StringIO(file["content"], newline=""))
            if line
        ] or [[]]
        files.append((file["file_id"], header, records))
    return files


def named_fields(header: list[str], record: list[str]) -> dict[str, str]:
    return {name: text for name, text in zip(header, record) if text}


def clean_file(header: list[str], records: list[list[str]]) -> tuple[str, list[dict]]:
    if not {"period", "type-name", "value"} <= set(header):
        return "missing_column", []
    rows = [
        {
            "period": to_period(f["period"], FILE_FORMATS),
            "type_name": f["type-name"],
            "value": to_number(f["value"]),
        }
        for f in (named_fields(header, record) for record in records)
        if "period" in f and "type-name" in f and to_number(f.get("value")) is not None
    ]
    return ("ok", rows) if all(map(is_complete, rows)) else ("bad_period", [])
