"""Small input tables that cover edge cases. All data, including the malformed JSON and CSV, is synthetic."""

import json
import math
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridloom.sources.tables import SCHEMAS

START = datetime(2024, 2, 20)
EDGE_CASE_VALUES = (
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -40.0,
    9000.0,
    700.0,
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " padded ",
    'a "quoted", name',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash",
    "é😀",
    '""',
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    runs, pages = _runs_and_pages()
    tables = {
        "fuel_readings": _fuel_readings(rng),
        "demand_readings": _demand_readings(rng),
        "fetch_runs": runs,
        "api_pages": pages,
        "raw_files": [
            (file_id, f"raw/{file_id % 5}.csv", START, text)
            for file_id, text in enumerate(_csv_files())
        ],
        "dashboard_requests": _requests(rng),
        "fuel_types": [
            ("GAS", "Gas"),
            ("SOL", "Solar"),
            ("PV", "Solar"),
            ("TID", "Tidal"),
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        _write_table(data_dir, name, rows)
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for name in SCHEMAS:
        _write_table(data_dir, name, [])
    return str(data_dir)


def page_body(*records: dict) -> str:
    return json.dumps({"response": {"total": str(len(records)), "data": records}})


def record(
    hour: int, value: object = "1", label: str | None = "Gas", **overrides: object
) -> dict:
    return {
        "period": f"{at_hour(hour):%Y-%m-%dT%H}",
        "respondent": "ZQNT",
        "type-name": label,
        "value": value,
    } | overrides


def at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def _write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        [
            (field.split()[0], _ARROW_TYPES[field.split()[1]])
            for field in SCHEMAS[name].split(", ")
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / f"{name}.parquet")


def _daily_curve(
    rng: random.Random, hour: float, level: float, phase: float = 0
) -> float:
    return (
        round(
            4
            * level
            * (1 + 0.3 * math.sin(math.tau * (hour + phase) / 24) + rng.gauss(0, 0.01))
        )
        / 4
    )


def _fuel_readings(rng: random.Random) -> list[tuple]:
    def generate_points() -> Iterator[tuple]:
        for label, level, edge_case_rate in (
            ("Gas", 300, 0.004),
            ("Solar", 280, 0.1),
            (None, 290, 0.3),
        ):
            for hour in range(500 if label else 120):
                for _ in range(
                    rng.choice((0, 1, 1, 1, 1, 1, 1, 2)) * (not 200 < hour < 206)
                ):
                    is_edge_case = rng.random() < edge_case_rate
                    value = (
                        rng.choice(EDGE_CASE_VALUES)
                        if is_edge_case
                        else _daily_curve(rng, hour, level, level)
                    )
                    yield "ZQNT", label, hour, (
                        None
                        if label == "Solar" and (hour < 50 or 300 < hour < 380)
                        else value
                    )
        yield from (
            ("ZQNT", "solar", 458, rng.choice((None, 5.0, 5.0, 6.0)))
            for _ in range(400)
        )
        yield from (
            ("FLAT", label, hour, 0.1)
            for hour in range(90)
            for label in ("Gas", "é", "Solar ")
        )
        yield from (("VOID", "Gas", hour, None) for hour in range(0, 200, 2))
        yield from (
            ("ZERO", label, hour, value)
            for hour in range(30)
            for label, value in (("", 3.0), ("Gas", -3.0))
        )
        yield from (
            ("FINE", "Gas", step / 3, _daily_curve(rng, step, 50))
            for step in range(130)
        )
        yield from (("OLD", "Gas", -day * 24 * 37, float(day)) for day in range(40))
        yield "ONCE", "Gas", -475_000.5, 1.0

    def fetch_time(respondent: str, label: str | None, hour: float) -> datetime:
        if label == "solar":
            return at_hour(480) + timedelta(
                microseconds=max(rng.randrange(-100, 200), 0)
            )
        return at_hour(
            (hour // 48 + rng.choice((1, 1, 1, 2, 9))) * 48
            if respondent == "ZQNT"
            else 400
        )

    points_by_arrival = sorted(
        generate_points(), key=lambda point: point[2] + rng.gauss(0, 90)
    )
    units = ["MWh" if value else None for *_, value in points_by_arrival]
    return [
        (
            3 * i,
            fetch_time(respondent, label, hour),
            at_hour(hour),
            respondent,
            *rng.sample(EDGE_CASE_TEXTS, 2),
            label,
            value,
            unit,
        )
        for i, ((respondent, label, hour, value), unit) in enumerate(
            zip(points_by_arrival, units)
        )
    ]


def _demand_readings(rng: random.Random) -> list[tuple]:
    points = [
        (
            respondent,
            hour,
            (
                rng.choice(EDGE_CASE_VALUES)
                if rng.random() < 0.008
                else _daily_curve(rng, hour, level, level)
            ),
        )
        for respondent, level, n_hours in (
            ("ZQNT", 600, 520),
            ("EAST", 90, 330),
            ("WEST", 1210, 300),
        )
        for hour in range(n_hours)
        for _ in range(rng.choice((1,) * 60 + (0, 2, 2, 2)))
    ]
    points += [("FLAT", hour, 5.0) for hour in range(100)] + [
        ("ZERO", hour, 0.0) for hour in range(80)
    ]
    points += [("RAMP", hour, 2.0 * hour) for hour in range(75)] + [
        ("VOID", hour, None) for hour in range(30)
    ]
    points += [
        ("FINE", step / 2, _daily_curve(rng, step, 50)) for step in range(60)
    ] + [("ONCE", 3, 1.0)]
    points += [("ZQNT", hour, None) for hour in range(-30, 0)]
    points.sort(key=lambda point: point[1] + rng.gauss(0, 90))
    rows = [
        (i, at_hour(600 + rng.randrange(3)), at_hour(hour), respondent, value)
        for i, (respondent, hour, value) in enumerate(points)
    ]
    hot_key_row = next(row for row in rows if row[2:4] == (at_hour(250), "EAST"))
    return rows + rng.sample(rows, 30) + [hot_key_row] * 100


def _runs_and_pages() -> tuple[list[tuple], list[tuple]]:
    full_page = page_body(record(458, "5"), record(457, 6))
    short_page = page_body(record(456, " 7 ", remark="late", Zone=None))
    raw_values = (
        "+8",
        ".5",
        "1.",
        "1.5e3",
        "1e999",
        "",
        "n/a",
        "1,204",
        "12d",
        "0x1F",
        "NaN",
        "inf",
        None,
        -2,
    )
    template_page = page_body(record(1, "a"), record(2, "b"), record(3, "c", ':1.50,"'))
    edge_case_records = [
        record(9, label=text, respondent=text) for text in EDGE_CASE_TEXTS
    ]
    scenarios = [
        (2, 3, [full_page, full_page, short_page]),
        (2, 2, [full_page, full_page, "beyond the cap"]),
        (2, 5, [short_page, full_page, "after the short page"]),
        (2, 5, [full_page, page_body()]),
        (2, 5, [page_body()]),
        (2, 5, [full_page]),
        (2, 5, []),
        (2, 5, [full_page, ..., short_page]),
        (2, 5, [full_page, ..., "faulty after a lost page"]),
        (2, 5, [full_page, (503, short_page)]),
        (2, 5, [page_body(record(0, period="2024-02-30T10"), record(1)), (404, None)]),
        (
            2,
            5,
            [
                page_body(record(457, "6"), record(456, None)),
                page_body(record(457, 6), record(456, "1")),
                short_page,
            ],
        ),
        (
            50,
            1,
            [
                page_body(
                    *(record(hour, value) for hour, value in enumerate(raw_values))
                )
            ],
        ),
        (50, 1, [page_body(*edge_case_records, {}, record(0, period=None))]),
        (
            50,
            1,
            [
                template_page.replace('"a"', "1.50")
                .replace('"b"', "1E3")
                .replace('"c"', "-0")
            ],
        ),
        (50, 1, [json.dumps(json.loads(short_page), indent=2)]),
    ]
    malformed_bodies = (
        None,
        "",
        "null",
        full_page[:-9],
        short_page + "}",
        short_page + " x",
        f"[{short_page}]",
        short_page.replace('"', "'"),
        "{}",
    )
    malformed_bodies += (
        '{"response": {"data": null}}',
        '{"response": {"data": {}}}',
        '{"response": "busy"}',
    )
    malformed_bodies += (
        short_page + ',"x":1',
        f"{short_page},{short_page}",
        short_page + ',{"seal":"guessed"}]}',
    )
    scenarios += [(5, 2, [body]) for body in malformed_bodies]
    scenarios.append(
        (
            9,
            1,
            [
                page_body(
                    7,
                    record(3, 1.5, remark="kept"),
                    None,
                    '{"value": "2"}',
                    [record(4)],
                )
            ],
        )
    )
    bad_periods = (
        "unknown",
        "",
        "2024-03-10T24",
        "2024-03-10",
        "2024-03-10T02\n",
        "2024-3-10T02",
    )
    scenarios += [(5, 2, [page_body(record(0, period=text))]) for text in bad_periods]
    scenarios.append((2, 0, [short_page]))

    runs, pages = [], []
    for run_id, (page_length, max_pages, responses) in enumerate(scenarios):
        runs.append(
            (
                run_id,
                at_hour(480 + 48 * (run_id % 3 - 1)),
                "ZQNT",
                "hourly",
                page_length,
                max_pages,
            )
        )
        for page_no, response in enumerate(responses):
            if response is not ...:
                status, body = (
                    response if isinstance(response, tuple) else (200, response)
                )
                pages.append(
                    (
                        run_id,
                        page_no * page_length,
                        at_hour(run_id * 7 % 11 + page_no),
                        status,
                        body,
                    )
                )
    return runs, pages + pages[::3]


def _csv_files() -> list[str]:
    header = "period,type-name,value\n"
    return [
        "",
        "\n\n",
        header,
        header.upper() + "2024-03-10,Gas,1\n",
        "period,value\n2024-03-10,1\n",
        header
        + "2024-03-10 02:00:00,Gas,1\n2024-03-08T05,Gas, 45 \n\n2024-03-09,Gas,.5e1\n2024-03-09,Gas,.5e1",
        header
        + '2024-03-10T02,"Waste, ""heat""","1.5"\r\n\r\n'
        + '"2024-03-10T03","two\r\n\nlines",2\r\n2024-03-10T04,"",3\r\n',
        header
        + '2024-03-10T02,5" pipe,1\n2024-03-10T03, ,2,surplus\n2024-03-10T04,Gas\n,,\n2024-03-10T05,"cut',
        header
        + "2024-03-10T02,Gas,n/a\nunknown,Gas,inf\n2024-03-10T03,Gas,1e999\n2024-03-10T04,Gas,4\n",
        header + "2024-02-30T10,Gas,1\n2024-03-10T04,Gas,4\n",
        header + "2024-03-10 02:00:60,Gas,1\n2024-03-10 02:00,Gas,12d\n",
        '\nvalue,"remark","respondent",type-name,period\n"1,204",x,ZQNT,Gas,2024-12-01\n-3,,é😀,Solar ,2024-06-07T16\n',
    ]


def _requests(rng: random.Random) -> list[tuple]:
    def random_date(lookback: int) -> date | None:
        return (
            None
            if rng.random() < 0.2
            else START.date() + timedelta(days=rng.randint(-lookback, 25))
        )

    requests = [
        (respondent, random_date(lookback), random_date(lookback))
        for respondent, lookback in (("ZQNT", 2), ("OLD", 1600))
        for _ in range(15)
    ]
    requests += [
        requests[0],
        ("ONCE", None, None),
        ("NOBODY", None, None),
        ("FINE", date(1900, 1, 1), date(9999, 12, 31)),
    ]
    return [
        (request_id, at_hour(408 + 24 * (request_id % 7)), *request)
        for request_id, request in enumerate(requests)
    ]
