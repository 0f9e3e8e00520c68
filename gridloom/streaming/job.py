"""Base class and helpers for starting, resuming and backfilling streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridloom.operators.ordering import build_range_filters
from gridloom.session import overridden, task_count
from gridloom.sources.batch_log import BatchLog
from gridloom.sources.filesystem import list_names, move
from gridloom.sources.merged_table import (
    BUCKETS,
    PARTITION_DAYS,
    PartitionLayout,
    MergedTable,
)
from gridloom.sources.tables import SCHEMAS, repartition_small_scan

# Keep row groups small: each delivery's writer buffers one in memory, and readers cannot split one.
_ROW_GROUP_BYTES = 8 * 1024 * 1024


@dataclass
class StreamJob(ABC):
    """Base class for jobs that stream one input ``table`` from a landing directory into tables under ``root``.

    Progress is checkpointed in ``<root>/checkpoint``. On restart, Spark reruns the uncommitted
    micro-batch with the same batch id, so ``process`` must be idempotent.
    """

    table: ClassVar[str]

    spark: SparkSession
    root: str
    partition_days: int = PARTITION_DAYS
    buckets: int = BUCKETS

    def log(self, name: str) -> BatchLog:
        """Return the job's append-only table ``name``."""
        return BatchLog(self.spark, f"{self.root}/{name}")

    def dated_table(self, name: str, time_col: str = "period") -> MergedTable:
        """One of the job's merged tables that is partitioned by time and respondent."""
        return MergedTable(
            self.spark,
            f"{self.root}/{name}",
            PartitionLayout(time_col, self.partition_days, buckets=self.buckets),
        )

    def respondent_table(self, name: str) -> MergedTable:
        """One of the job's merged tables that is partitioned by respondent."""
        return MergedTable(
            self.spark,
            f"{self.root}/{name}",
            PartitionLayout(time=None, buckets=self.buckets),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to ``process``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start polling ``landing_dir`` every ``interval`` (e.g. "1 minute"); if omitted, stop once caught up."""
        reader = self.spark.readStream.schema(SCHEMAS[self.table]).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(reader.parquet(landing_dir))
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )
        # State is stored per shuffle partition, and AQE cannot coalesce those partitions.
        with overridden(
            self.spark, {"spark.sql.shuffle.partitions": task_count(self.spark)}
        ):
            return (
                writer.option("checkpointLocation", f"{self.root}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, landing_dir: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(landing_dir).awaitTermination()

    def replay(self, df: DataFrame, arrival_col: str, deliveries: int = 3) -> DataFrame:
        """Backfill from ``df``: split it into deliveries ordered by ``arrival_col`` and resume the job after each."""
        staging_dir = f"{self.root}/staging"
        landing_dir = f"{self.root}/landing"
        range_filters = build_range_filters(df, arrival_col, deliveries)
        delivery_index = F.coalesce(
            *[
                F.when(in_range, delivery)
                for delivery, in_range in enumerate(range_filters)
            ]
        )
        deliveries_df = repartition_small_scan(df, arrival_col).withColumn(
            "delivery", delivery_index
        )
        # Allow one concurrent writer per delivery; otherwise each task sorts its entire input split by delivery.
        with overridden(
            df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": len(range_filters) + 1},
        ):
            deliveries_df.write.option(
                "parquet.block.size", _ROW_GROUP_BYTES
            ).partitionBy("delivery").parquet(staging_dir)
        staged_names = list_names(self.spark, staging_dir)
        for delivery in range(len(range_filters)):
            if f"delivery={delivery}" in staged_names:
                move(
                    self.spark,
                    f"{staging_dir}/delivery={delivery}",
                    f"{landing_dir}/{delivery}",
                )
            else:
                df.limit(0).write.parquet(f"{landing_dir}/{delivery}")
            self.catch_up(landing_dir)
        return self.result()


def drop_seen_keys(
    df: DataFrame, keys: Sequence[str], seen_log: BatchLog, batch_id: int
) -> DataFrame:
    """Deduplicate ``df`` against the keys logged by earlier batches. The first key must be numeric.

    Ids increase with arrival order, so a range filter on the first key skips most of the log's files.
    """
    prior_batches = seen_log.batches(before=batch_id)
    if not prior_batches:
        return df
    min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).first()
    seen_df = seen_log.read(prior_batches).filter(
        F.col(keys[0]).between(min_key, max_key)
    )
    return df.join(seen_df, list(keys), "left_anti")
