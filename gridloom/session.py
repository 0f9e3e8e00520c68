"""SparkSession setup for the CLI and configuration helpers for the library."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

BLOCK_ROWS_KEY = "spark.gridloom.blockRows"
BROADCAST_ROWS_KEY = "spark.gridloom.broadcastRows"

BLOCKS_PER_TASK = 4

# The JVM does not JIT-compile methods over 8,000 bytes, a size Spark's codegen reaches at about 60 columns.
WIDE_TABLE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_session(
    name: str = "gridloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any externally created session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column costs more than planning a wide table.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **WIDE_TABLE_SETTINGS,
    }
    return (
        SparkSession.builder.appName(name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def block_rows(spark: SparkSession) -> int:
    """Return the target maximum number of rows per block when splitting a group."""
    return int(spark.conf.get(BLOCK_ROWS_KEY, "262144"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a table of known size."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "500000"))


def task_count(
    spark: SparkSession, n_rows: int = 0, blocks: int = BLOCKS_PER_TASK
) -> int:
    """Return the partition count for compute-intensive work that adaptive query execution would over-coalesce.

    Uses at least one partition per core, and enough to split ``n_rows`` rows into at most ``blocks`` blocks each.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions,
        ceil(n_rows / (blocks * block_rows(spark))),
    )


def streamed_task_limit(spark: SparkSession) -> int:
    """Return the shuffle bypass-merge threshold, or ``task_count`` if that is larger.

    Above the threshold, a shuffle buffers and sorts each input partition instead of streaming its rows.
    """
    threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    return max(threshold, task_count(spark))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
