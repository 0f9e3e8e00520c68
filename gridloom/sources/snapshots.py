"""CSV snapshots with headers, one per run or file, each of which a later write can replace.

Tasks write their files directly to a new directory. The write then commits a single index table that
maps each of its keys to that directory. The keys, not the rows, therefore determine what is replaced,
and an interrupted write leaves all existing snapshots intact.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.operators.joins import join_lookup
from gridloom.sources.batch_log import BatchLog
from gridloom.sources.csv_folders import write_csv_folders
from gridloom.sources.files import empty_table, read_csv


@dataclass(frozen=True)
class CsvSnapshots:
    """Snapshots at ``<path>/write=<name>/<key>=<id>``, where ids are integers. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    key: str

    def replace(self, keys: DataFrame, rows: DataFrame) -> str:
        """Replace the snapshots for ``keys`` with ``rows``, and return the new directory.

        ``keys`` contains the key column and ``n_rows``: 0 writes a header-only snapshot, and null marks
        the snapshot as deleted. ``rows`` must be partitioned by key and sorted by key within partitions.
        """
        batch_id = self._index.next_batch()
        write_id = f"{batch_id}_{uuid.uuid4().hex[:8]}"
        write_dir = f"{self.path}/write={write_id}"
        write_csv_folders(rows, keys.filter("n_rows = 0"), self.key, write_dir)
        entries = keys.select(
            self.key,
            "n_rows",
            F.lit(batch_id).alias("batch"),
            F.lit(write_id).alias("write"),
        )
        self._index.append(entries, batch_id)
        return write_dir

    def current(self) -> DataFrame:
        """Return the key, ``n_rows``, ``write`` and ``folder`` of every snapshot that is not replaced or deleted."""
        latest = (
            self._index.read()
            .groupBy(self.key)
            .agg(F.max(F.struct("batch", "write", "n_rows")).alias("entry"))
        )
        folder = F.format_string(
            f"%s/write=%s/{self.key}=%s", F.lit(self.path), "entry.write", self.key
        )
        return latest.select(
            self.key, "entry.n_rows", "entry.write", folder.alias("folder")
        ).dropna(subset="n_rows")

    def read(self, file_schema: StructType) -> DataFrame:
        """Read all current snapshots, returning the ``file_schema`` columns followed by the key column."""
        schema = StructType(
            [*file_schema, *StructType.fromDDL(f"write string, {self.key} bigint")]
        )
        if not self._index.batches():
            return empty_table(self.spark, schema).drop("write")
        current = self.current().select(self.key, "write")
        return join_lookup(
            read_csv(self.spark, self.path, schema),
            current,
            current.columns,
            "left_semi",
        ).drop("write")

    @property
    def _index(self) -> BatchLog:
        return BatchLog(
            self.spark,
            f"{self.path}/_index",
            f"{self.key} bigint, n_rows bigint, batch int, write string",
        )
