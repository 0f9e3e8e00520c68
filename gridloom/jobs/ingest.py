"""Ingest responses from the paginated source as one raw CSV snapshot per run."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.functions.clock import API_PERIOD_LENGTHS
from gridloom.session import task_count
from gridloom.sources.http import MAX_PAGES, PAGE_LENGTH
from gridloom.sources.pages import assemble_runs
from gridloom.sources.snapshots import CsvSnapshots
from gridloom.sources.tables import SOURCE_FIELDS, rename_source_fields

logger = logging.getLogger(__name__)

# Given runs, returns their pages: ``land_responses`` for the live source, ``pages_of`` for a log.
PageSource = Callable[[DataFrame], DataFrame]

_SNAPSHOT_SCHEMA = (
    "position bigint, period timestamp_ntz, respondent string, `respondent-name` string, fueltype string, "
    "`type-name` string, value double, `value-units` string, other_fields string"
)


def create_runs(
    spark: SparkSession,
    respondents: Sequence[str],
    frequency: str = "hourly",
    max_pages: int = MAX_PAGES,
    page_length: int = PAGE_LENGTH,
    started_at: datetime | None = None,
) -> DataFrame:
    """Create one run per respondent.

    The run id is a hash of the request and start time, so a retried trigger resumes the same run.
    """
    if frequency not in API_PERIOD_LENGTHS:
        raise ValueError(
            f"Unknown frequency {frequency!r}; choose from {tuple(API_PERIOD_LENGTHS)}"
        )
    timestamp = (started_at or datetime.now(UTC)).replace(tzinfo=None)
    request = spark.range(1, numPartitions=1).select(
        F.lit(timestamp.isoformat()).cast("timestamp_ntz").alias("started_at"),
        F.explode(F.lit(sorted(set(respondents))).cast("array<string>")).alias(
            "respondent"
        ),
        F.lit(frequency).alias("frequency"),
        F.lit(page_length).alias("page_length"),
        F.lit(max_pages).alias("max_pages"),
    )
    return request.select(
        F.shiftrightunsigned(F.xxhash64(*request.columns), 1).alias("run_id"), "*"
    )


def ingest_respondents(
    spark: SparkSession,
    source: PageSource,
    root: str,
    respondents: Sequence[str],
    frequency: str = "hourly",
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Create one run per respondent and ingest it with ``ingest_runs``."""
    runs = create_runs(spark, respondents, frequency, max_pages)
    return ingest_runs(runs, source(runs), root)


def ingest_runs(runs: DataFrame, pages: DataFrame, root: str) -> DataFrame:
    """Write or overwrite the snapshot under ``<root>/raw`` for each successful run, including empty runs.

    Unexpected source fields are preserved as JSON in ``other_fields``. Failed runs and their
    reasons are appended to ``<root>/failed_runs``. Returns the outcome of every run.
    """
    outcomes, records = assemble_runs(runs, pages)
    other_fields_json = F.when(F.size("other_fields") > 0, F.to_json("other_fields"))
    snapshots = records.withColumn(
        "other_fields", other_fields_json
    ).withColumnsRenamed(SOURCE_FIELDS)
    raw_snapshots(runs.sparkSession, root).replace(
        outcomes.filter("failure IS NULL"), partition_by_run(snapshots, "position")
    )

    failed_runs = outcomes.filter("failure IS NOT NULL").select(
        "run_id", "respondent", "started_at", "failure"
    )
    failed_runs.write.mode("append").parquet(f"{root}/failed_runs")
    logger.info(
        "Failed runs by reason: %s",
        dict(failed_runs.groupBy("failure").count().collect()),
    )
    return outcomes


def raw_snapshots(spark: SparkSession, root: str) -> CsvSnapshots:
    """Return the snapshot store that ``ingest_runs`` writes to under ``root``."""
    return CsvSnapshots(spark, f"{root}/raw", "run_id")


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Read the records that ``ingest_runs`` has written under ``root``."""
    return rename_source_fields(
        raw_snapshots(spark, root).read(StructType.fromDDL(_SNAPSHOT_SCHEMA))
    )


def partition_by_run(df: DataFrame, sort_col: str) -> DataFrame:
    """Repartition by ``run_id`` and sort each run by ``sort_col``. The page limit bounds the size of a run."""
    return df.repartition(task_count(df.sparkSession), "run_id").sortWithinPartitions(
        "run_id", sort_col
    )
