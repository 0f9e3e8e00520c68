"""Tests that CSV snapshots are byte-identical on mounted disks and other file systems."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from gridloom.session import overridden
from gridloom.sources.snapshots import CsvSnapshots

# Synthetic values covering CSV quoting and escaping edge cases.
TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "back\\slash",
    "#1",
    "Énergie ☀",
    "\t",
    "a\r\nb",
]
NUMBERS = [None, 0.1, -0.0, 1e-7, 1e21, 12.0]


@pytest.fixture
def rows(spark):
    records = [
        (
            run_id,
            position,
            datetime(2024, 3, 10, 2),
            text,
            NUMBERS[position % len(NUMBERS)],
            text,
        )
        for run_id in (None, -1, 1, 2**62)
        for position, text in enumerate(TEXTS)
    ]
    schema = "run_id bigint, position int, period timestamp_ntz, `type-name` string, value double, note string"
    return (
        spark.createDataFrame(records, schema)
        .repartition(2, "run_id")
        .sortWithinPartitions("run_id", "position")
    )


@pytest.fixture
def keys(spark):
    row_counts = [
        *((run_id, len(TEXTS)) for run_id in (None, -1, 1, 2**62)),
        (7, 0),
        (8, None),
    ]
    return spark.createDataFrame(row_counts, "run_id bigint, n_rows bigint")


def read_snapshot_files(root):
    return sorted(
        (file.parent.name, file.read_bytes())
        for file in root.glob("write=*/*/*")
        if file.suffix != ".crc"
    )


def test_mounted_disk_write_bypasses_hadoop_writer_with_identical_output(
    spark, keys, rows, tmp_path
):
    (tmp_path / "remote").mkdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.snapshots.link./out", (tmp_path / "remote").as_uri()
    )
    remote = CsvSnapshots(spark, "viewfs://snapshots/out", "run_id")
    remote.replace(keys, rows)

    mounted = CsvSnapshots(spark, f"file://{tmp_path}/mounted disk", "run_id")
    with (
        overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}),
        patch.object(DataFrameWriter, "csv", side_effect=AssertionError),
    ):
        mounted.replace(keys, rows)

    assert len(read_snapshot_files(tmp_path / "remote")) == 5
    assert read_snapshot_files(tmp_path / "mounted disk") == read_snapshot_files(
        tmp_path / "remote"
    )
    assert mounted.read(rows.drop("run_id").schema).count() == 4 * len(TEXTS)
