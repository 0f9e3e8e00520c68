"""A partitioned, copy-on-write Parquet table that supports upserts.

A merge reads the partitions containing its keys, replaces the matching rows, and writes new copies
of the changed partitions. It then commits a small manifest that lists the directory of every
partition. Nothing is modified in place, so the previous version stays readable if a merge fails
partway through or commits while a reader is still running.
"""

import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.functions.names import quoted
from gridloom.operators.cuts import WHOLE_GROUP_BLOCKS, sample_sizes
from gridloom.operators.joins import null_safe_join
from gridloom.operators.versions import latest_per_key
from gridloom.session import block_rows, broadcast_rows, task_count
from gridloom.sources.files import fresh_writer, read_parquet
from gridloom.sources.filesystem import (
    commit_json,
    last_committed,
    list_names,
    read_json,
)
from gridloom.workspace import checkpoint

PARTITION_DAYS = 32
BUCKETS = 4


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by hash bucket of ``key`` and, if ``time`` is set, by intervals of ``days`` days.

    More buckets and fewer days mean smaller rewrites but more files.
    """

    time: str | None = "period"
    days: int = PARTITION_DAYS
    key: str = "respondent"
    buckets: int = BUCKETS

    @property
    def sql(self) -> str:
        """SQL for a row's partition id. Ids within a bucket increase with time and are equal modulo ``buckets``."""
        interval_sql = (
            f"floor(unix_date(date({quoted(self.time)})) / {self.days})"
            if self.time
            else "0"
        )
        return f"{interval_sql} * {self.buckets} + pmod(xxhash64({quoted(self.key)}), {self.buckets})"

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Collect the partition ids of ``rows``. The date range and bucket count bound the size of the result."""
        return {
            part_id for (part_id,) in rows.selectExpr(self.sql).distinct().collect()
        }

    def sizes_of(self, rows: DataFrame) -> dict[int, int]:
        """Count ``rows`` per partition id."""
        return dict(rows.groupBy(F.expr(self.sql)).count().collect())


@dataclass(frozen=True, eq=False)
class MergedTable:
    """A versioned table at ``path``. A row's keys must determine its partition in ``layout``.

    Concurrent writers are not supported. A write may record a ``batch_id``, after which ``has_applied``
    returns true for that id and all lower ones.
    """

    spark: SparkSession
    path: str
    layout: PartitionLayout = PartitionLayout()

    def version(self) -> int:
        """Return the current table version, which is the number of commits."""
        return last_committed(self.spark, f"{self.path}/_versions")

    def has_applied(self, batch_id: int) -> bool:
        """Return whether this streaming batch, or a later one, has been committed to the table."""
        return batch_id <= self._listing(self.version())["batch_id"]

    def lags_behind(self, source: "MergedTable") -> bool:
        """Return whether this table does not exist yet or ``source`` has committed a later streaming batch."""
        return not (
            self.version()
            and self.has_applied(source._listing(source.version())["batch_id"])
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        manifest = self._listing(self.version())
        if manifest["schema"] is None:
            raise FileNotFoundError(f"No table at {self.path}")
        paths = (
            path
            for part_id, path in manifest["folders"].items()
            if partitions is None or part_id in partitions
        )
        return read_parquet(
            self.spark,
            [f"{self.path}/{p}" for p in paths],
            StructType.fromJson(manifest["schema"]),
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match a row of ``keys`` on all of its columns.

        A small key set is broadcast. A large one is shuffled together with the rows, with the partition
        count sized for both, so a downstream aggregation on these keys can reuse that shuffle.
        """
        key_counts = self.layout.sizes_of(keys)
        key_cols = [quoted(name) for name in keys.columns]
        rows = self.read(set(key_counts))
        distinct_keys = keys.distinct()
        n_keys = sum(key_counts.values())
        if n_keys <= broadcast_rows(self.spark):
            return null_safe_join(
                rows, F.broadcast(distinct_keys), keys.columns, "left_semi"
            )
        size_estimate = sample_sizes(rows, keys.columns)
        if size_estimate.block is not None:
            # Adaptive query execution can split a skewed key in a join, but not in a window.
            return null_safe_join(rows, distinct_keys, keys.columns, "left_semi")
        return (
            rows.unionByName(
                distinct_keys.withColumn("_is_key", F.lit(True)),
                allowMissingColumns=True,
            )
            .repartition(
                task_count(self.spark, size_estimate.table + n_keys), *key_cols
            )
            .withColumn(
                "_is_wanted", F.max("_is_key").over(Window.partitionBy(*key_cols))
            )
            .filter("_is_wanted AND _is_key IS NULL")
            .drop("_is_key", "_is_wanted")
        )

    def partitions_around(self, rows: DataFrame) -> tuple[set[int], set[int]]:
        """Split the stored partitions in the buckets of ``rows`` at each bucket's earliest input partition.

        Returns the ids before that partition, and the ids from that partition onward.
        """
        buckets = self.layout.buckets
        first_ids = {
            part_id % buckets: part_id
            for part_id in sorted(self.layout.partitions_of(rows), reverse=True)
        }
        stored_ids = {
            part_id
            for part_id in self._listing(self.version())["folders"]
            if part_id % buckets in first_ids
        }
        earlier_ids = {
            part_id for part_id in stored_ids if part_id < first_ids[part_id % buckets]
        }
        return earlier_ids, stored_ids - earlier_ids

    def upsert(self, rows: DataFrame, keys: Sequence[str], batch_id: int = -1) -> None:
        """Insert ``rows``, replacing all stored rows with matching keys. Empty input is a no-op if the table exists."""
        rows, version = checkpoint(rows), self.version()
        partitions = self.layout.partitions_of(rows)
        if not version:
            self._commit(partitions, self._rebalanced(rows), version, batch_id)
        elif partitions:
            unchanged_rows = null_safe_join(
                self.read(partitions),
                rows.select(*map(quoted, keys)),
                keys,
                "left_anti",
            )
            self._commit(
                partitions,
                self._rebalanced(unchanged_rows.unionByName(rows)),
                version,
                batch_id,
            )

    def keep_latest(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        version: Sequence[str],
        batch_id: int = -1,
    ) -> None:
        """Upsert ``changes``, keeping the latest row per key as ordered by the ``version`` columns.

        Nothing is written to an existing table unless ``changes`` contains a new key or a newer row.
        """
        table_version = self.version()
        partitions = self.layout.partitions_of(changes)
        if None in partitions:
            raise ValueError(f"Every row needs a {self.layout.time}")
        # A partition must be rewritten if it is new or receives a row newer than all of its stored rows.
        # The remaining partitions are checked key by key.
        new_max, stored_max = (
            f"max(if({cond}, {quoted(version[0])}, NULL))"
            for cond in ("NOT _is_stored", "_is_stored")
        )
        rewrite_cond = F.expr(f"NOT bool_or(_is_stored) OR {new_max} > {stored_max}")
        stats = (
            self._beside_stored(changes, partitions)
            .groupBy("part")
            .agg(F.count("*"), rewrite_cond)
            .collect()
        )
        changed = {
            part_id: size for part_id, size, must_rewrite in stats if must_rewrite
        }
        maybe_changed = {
            part_id: size for part_id, size, must_rewrite in stats if not must_rewrite
        }

        has_large_partition = any(
            size > WHOLE_GROUP_BLOCKS * block_rows(self.spark) for _, size, _ in stats
        )
        if has_large_partition and sample_sizes(changes, keys).block is not None:
            # Deduplicate before the shuffle so that the versions of a skewed key do not overload one task.
            changes = latest_per_key(changes, keys, version)
        if maybe_changed:
            candidates = self._rivals(changes, set(maybe_changed), [*keys, *version])
            updates = self._newest(candidates, keys, version, maybe_changed).filter(
                "NOT _is_stored"
            )
            changed |= {
                part_id: maybe_changed[part_id]
                for (part_id,) in updates.select("part").distinct().collect()
            }
        if changed or not table_version:
            latest_rows = self._newest(
                self._beside_stored(changes, set(changed)), keys, version, changed
            )
            self._commit(
                changed, latest_rows.drop("_is_stored"), table_version, batch_id
            )

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        fold: Callable[[DataFrame], DataFrame],
        batch_id: int = -1,
    ) -> None:
        """Union ``changes`` with the stored rows that match their keys, apply ``fold`` and upsert the result."""
        if self.version():
            changes = self.lookup(changes.select(*map(quoted, keys))).unionByName(
                changes
            )
        self.upsert(fold(changes), keys, batch_id)

    def superseded_folders(self) -> list[str]:
        """List the directories the current version no longer references. They can be deleted once readers finish."""
        version = self.version()
        active = {
            path.split("/")[0] for path in self._listing(version)["folders"].values()
        }
        matches = filter(
            None,
            (
                re.fullmatch(r"v(\d+)-\w+", name)
                for name in list_names(self.spark, self.path)
            ),
        )
        return [
            f"{self.path}/{match[0]}"
            for match in matches
            if int(match[1]) <= version and match[0] not in active
        ]

    def _beside_stored(
        self, changes: DataFrame, partitions: Collection[int]
    ) -> DataFrame:
        """Union the stored rows and ``changes`` in ``partitions``, adding the ``part`` and ``_is_stored`` columns."""
        rows = changes.withColumn("_is_stored", F.lit(False))
        if self.version():
            rows = (
                self.read(partitions)
                .withColumn("_is_stored", F.lit(True))
                .unionByName(rows)
            )
        return rows.withColumn("part", F.expr(self.layout.sql)).filter(
            F.col("part").isin(list(partitions))
        )

    def _rivals(
        self, changes: DataFrame, partitions: Collection[int], columns: Sequence[str]
    ) -> DataFrame:
        """Select ``columns`` from the output of ``_beside_stored`` for change detection.

        If the incoming layout keys are few enough to broadcast, stored rows are pruned when their layout
        key has no incoming change in the same partition.
        """
        rows = self._beside_stored(changes, partitions)
        join_keys = ["part", self.layout.key]
        incoming_keys = checkpoint(
            rows.filter("NOT _is_stored").select(*map(quoted, join_keys)).distinct()
        )
        if incoming_keys.count() <= broadcast_rows(self.spark):
            rows = null_safe_join(
                rows, F.broadcast(incoming_keys), join_keys, "left_semi"
            )
        return rows.select("part", "_is_stored", *map(quoted, dict.fromkeys(columns)))

    def _newest(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        version: Sequence[str],
        sizes: Mapping[int, int],
    ) -> DataFrame:
        """Return the latest row per key from the output of ``_beside_stored``, preferring the stored row on a tie.

        ``sizes`` gives the row count of each partition, which is used to split it into slices of about one
        block. A single shuffle by partition and slice serves both the deduplication and the write.
        """
        map_entries = ", ".join(
            f"{part_id}L, {ceil(n / block_rows(self.spark))}"
            for part_id, n in sizes.items()
        )
        n_slices = F.expr(
            f"try_element_at(map({map_entries}), part)" if map_entries else "1"
        )
        rows = rows.withColumn(
            "_slice", F.pmod(F.xxhash64(*map(quoted, keys)), n_slices)
        )
        rows = rows.repartition(
            task_count(self.spark, sum(sizes.values())), "part", "_slice"
        )
        return latest_per_key(
            rows, ["part", "_slice", *keys], [*version, "_is_stored"]
        ).drop("_slice")

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Add ``part`` and rebalance by it, so that adaptive query execution can split a skewed partition."""
        return rows.withColumn("part", F.expr(self.layout.sql)).hint(
            "rebalance", "part"
        )

    def _commit(
        self, partitions: Collection[int], rows: DataFrame, version: int, batch_id: int
    ) -> None:
        """Commit ``version + 1``, replacing ``partitions`` with ``rows``, which are already shuffled by ``part``."""
        write_dir = f"v{version + 1}-{uuid.uuid4().hex[:8]}"
        previous_manifest = self._listing(version)
        fresh_writer(rows).partitionBy("part").parquet(
            f"{self.path}/{write_dir}", compression="zstd"
        )
        manifest = {
            "batch_id": max(batch_id, previous_manifest["batch_id"]),
            "folders": previous_manifest["folders"]
            | {part_id: f"{write_dir}/part={part_id}" for part_id in partitions},
            "partition": self.layout.sql,
            "schema": rows.drop("part").schema.jsonValue(),
        }
        commit_json(self.spark, f"{self.path}/_versions/{version + 1}.json", manifest)

    def _listing(self, version: int) -> dict[str, Any]:
        if not version:
            return {"batch_id": -1, "folders": {}, "schema": None}
        manifest = read_json(self.spark, f"{self.path}/_versions/{version}.json")
        if manifest["partition"] != self.layout.sql:
            raise ValueError(
                f"The table at {self.path} is partitioned by {manifest['partition']}"
            )
        return manifest | {
            "folders": {
                int(part_id): path for part_id, path in manifest["folders"].items()
            }
        }
