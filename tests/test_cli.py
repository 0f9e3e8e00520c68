"""End-to-end tests for the CLI commands using small input files."""

from unittest.mock import patch

import pytest

from gridloom import cli
from gridloom.sources.zones import Zones
from tests.support.awkward_tables import at_hour, page_body, record


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: cli.main(
        [*command.split(), "--root", f"{tmp_path}/out"], spark
    )


@pytest.fixture
def raw_csv(tmp_path):
    lines = [
        f"{at_hour(hour)},{fuel},{hour + len(fuel)}"
        for hour in range(30)
        for fuel in ("Gas", "Solar")
    ]
    (tmp_path / "raw.csv").write_text("\n".join(["period,type-name,value", *lines]))
    return tmp_path / "raw.csv"


def test_etl_exits_with_1_if_any_run_fails(spark, run, tmp_path):
    body = page_body(record(1))
    with patch.object(
        cli,
        "HttpTransport",
        lambda url: lambda page: (200 if page.respondent == "UP" else 503, body),
    ):
        assert run("etl UP --url unused --started-at 2024-03-01T06") == 0
        assert run("etl UP DOWN --url unused --started-at 2024-03-01T06") == 1
    assert Zones(spark, f"{tmp_path}/out").read("model_ready").count() == 1


@pytest.mark.parametrize(
    ("command", "output"),
    [
        ("query hourly_profile --input {}", "hourly_profile"),
        ("arima --order 2 1 0 --input {}/demand_readings.parquet", "scores"),
        ("dashboard --first 2024-03-01 --input {}/fuel_readings.parquet", "profile"),
    ],
)
def test_commands_write_output_tables(
    spark, run, sample_dir, tmp_path, command, output
):
    assert run(command.format(sample_dir)) == 0
    assert not spark.read.parquet(f"{tmp_path}/out/{output}").isEmpty()
