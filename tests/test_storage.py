"""Tests for table I/O, batch logs, merged tables and the shared directory."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from gridloom.sources.batch_log import BatchLog
from gridloom.sources.files import REPLACED, read_readings, write_csv, write_parquet
from gridloom.sources.filesystem import commit_json, last_committed
from gridloom.workspace import shared_folder
from tests.support.awkward_tables import at_hour


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    df = write_parquet(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        write_parquet(df.selectExpr("1 DIV (id - 2) AS id"), f"{tmp_path}/table")
    assert sorted(spark.read.parquet(f"{tmp_path}/table").collect()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_self_overwrite_succeeds_and_backs_up_previous_version(spark, tmp_path):
    path = f"{tmp_path}/day=1"
    df = write_parquet(
        spark.range(4).selectExpr("id", "id % 2 AS side"), path, ["side"]
    )
    write_parquet(df.filter("side = 1"), path, ["side"])
    assert sorted(spark.read.parquet(str(tmp_path)).select("id").collect()) == [
        (1,),
        (3,),
    ]
    (backup_dir,) = (tmp_path / REPLACED).iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 4


def test_csv_reader_nulls_invalid_values_and_rejects_invalid_periods(spark, tmp_path):
    # Both malformed inputs are synthetic.
    (tmp_path / "good.csv").write_text(
        "period,type-name,value\n2024-02-20T01,Gas,n/a\n,Gas,2\n"
    )
    (tmp_path / "bad.csv").write_text("period,type-name,value\nsoon,Gas,1\n")
    readings_df = read_readings(spark, f"{tmp_path}/good.csv", "csv")
    assert readings_df.select("period", "type_name", "value").collect() == [
        (at_hour(1), "Gas", None),
        (None, "Gas", 2),
    ]
    with pytest.raises(PySparkException, match="Not a period: soon"):
        read_readings(spark, f"{tmp_path}/bad.csv", "csv").collect()


def test_batch_log_ignores_then_overwrites_uncommitted_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    spark.range(50, 60).write.parquet(f"{tmp_path}/batch=0")
    assert log.read().isEmpty()
    log.append(spark.range(2), 0)
    log.append(spark.range(9), 0)
    assert sorted(log.read().collect()) == [(0,), (1,)]


def test_commit_rejects_duplicate_version(spark, tmp_path):
    commit_json(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        commit_json(spark, f"{tmp_path}/1.json", "second")


def test_finds_latest_version_without_directory_listing(spark, tmp_path):
    for version in range(10):
        assert last_committed(spark, str(tmp_path)) == version
        (tmp_path / f"{version + 1}.json").touch()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
