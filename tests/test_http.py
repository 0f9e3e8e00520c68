"""Tests for the HTTP source with a mocked network. The API key, URL and responses are fake."""

from unittest.mock import MagicMock, patch
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle

from gridloom.jobs.ingest import ingest_respondents, create_runs, read_snapshots
from gridloom.sources.http import (
    NO_RESPONSE,
    HttpTransport,
    PageRequest,
    land_responses,
)
from tests.support.awkward_tables import at_hour, page_body, record

API_KEY = "made-up/key"
PAGE = PageRequest(1, "EAST", "hourly", 4, 2)
TRANSPORT = HttpTransport("https://source.invalid/data", attempts=3, timeout_seconds=5)


@pytest.fixture
def network(monkeypatch):
    monkeypatch.setenv(TRANSPORT.key_variable, API_KEY)
    with patch("urllib.request.urlopen") as mock_urlopen, patch(
        "gridloom.sources.http.time"
    ) as mock_time:
        mock_urlopen.sleep = mock_time.sleep
        yield mock_urlopen


def mock_response(body):
    response = MagicMock()
    response.__enter__.return_value = MagicMock(
        status=200, **{"read.return_value": body.encode()}
    )
    return response


def make_http_error(status):
    return HTTPError("", status, "", None, None)


def make_five_record_transport():
    bodies = [page_body(*map(record, range(count))) for count in range(6)]
    return lambda page: (
        (500, None)
        if page.respondent == "DOWN"
        else (200, bodies[min(5 - page.offset, page.length)])
    )


def test_request_sends_page_params_without_leaking_api_key(network):
    network.return_value = mock_response(f'{{"request": {{"api_key": "{API_KEY}"}}}}')
    assert TRANSPORT(PAGE) == (200, '{"request": {"api_key": "***"}}')
    query = dict(parse_qsl(urlsplit(network.call_args.args[0].full_url).query))
    assert {
        "api_key": API_KEY,
        "facets[respondent][]": "EAST",
        "offset": "4",
        "length": "2",
    }.items() <= query.items()
    assert network.call_args.kwargs == {"timeout": 5}
    assert API_KEY.encode() not in cloudpickle.dumps(TRANSPORT)


@pytest.mark.parametrize(
    ("responses", "outcome", "pauses"),
    [
        (
            [make_http_error(429), TimeoutError(), mock_response("{}")],
            (200, "{}"),
            [1, 2],
        ),
        ([ConnectionResetError()] * 3, (NO_RESPONSE, None), [1, 2]),
        ([make_http_error(403)], (403, None), []),
    ],
)
def test_only_transient_errors_are_retried(network, responses, outcome, pauses):
    network.side_effect = responses
    assert TRANSPORT(PAGE) == outcome
    assert [call.args[0] for call in network.sleep.call_args_list] == pauses


def test_missing_api_key_raises(monkeypatch):
    monkeypatch.delenv(TRANSPORT.key_variable, raising=False)
    with pytest.raises(RuntimeError, match=TRANSPORT.key_variable):
        TRANSPORT(PAGE)


@pytest.mark.parametrize(("max_pages", "offsets"), [(10, [0, 2, 4]), (2, [0, 2])])
def test_pagination_stops_at_partial_page_or_max_pages_and_is_idempotent(
    spark, tmp_path, max_pages, offsets
):
    runs_df = create_runs(
        spark, ["EAST"], max_pages=max_pages, page_length=2, started_at=at_hour(0)
    )
    land_responses(runs_df, make_five_record_transport(), str(tmp_path))
    pages_df = land_responses(runs_df, lambda page: 1 / 0, str(tmp_path))
    assert sorted(page.page_offset for page in pages_df.collect()) == offsets


def test_run_is_refetched_after_transient_error(spark, tmp_path):
    runs_df = create_runs(
        spark, ["EAST", "BANNED"], page_length=2, started_at=at_hour(0)
    )
    ok_transport = make_five_record_transport()

    def failing_transport(page):
        return (
            (403, None)
            if page.respondent == "BANNED"
            else (503, None) if page.offset else ok_transport(page)
        )

    land_responses(runs_df, failing_transport, str(tmp_path))
    pages_df = land_responses(runs_df, ok_transport, str(tmp_path)).join(
        runs_df, "run_id"
    )
    assert sorted(
        pages_df.select("respondent", "page_offset", "http_status").collect()
    ) == [
        ("BANNED", 0, 403),
        *(("EAST", offset, 200) for offset in (0, 2, 4)),
    ]


def test_failures_are_isolated_per_respondent(spark, tmp_path):
    def fetch_pages(runs_df):
        return land_responses(
            runs_df, make_five_record_transport(), f"{tmp_path}/responses"
        )

    outcomes_df = ingest_respondents(
        spark, fetch_pages, str(tmp_path), ["EAST", "DOWN"]
    )
    assert dict(outcomes_df.select("respondent", "failure").collect()) == {
        "EAST": None,
        "DOWN": "http_error",
    }
    assert read_snapshots(spark, str(tmp_path)).count() == 5
