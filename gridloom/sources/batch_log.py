"""An append-only Parquet table with one directory per batch."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridloom.sources.files import read_parquet, write_parquet
from gridloom.sources.filesystem import (
    commit_json,
    committed_numbers,
    exists,
    read_json,
)


@dataclass(frozen=True)
class BatchLog:
    """A batch log with idempotent appends. Readers see only committed batches.

    Concurrent writers are not supported. ``schema`` is required only to read an empty log.
    """

    spark: SparkSession
    path: str
    schema: str | None = None

    def batches(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those less than ``before``."""
        committed_ids = committed_numbers(self.spark, f"{self.path}/_complete")
        return [
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write and commit a batch, replacing any partial write. No-op if the batch is already committed."""
        if not exists(self.spark, self._marker(batch_id)):
            self.commit(batch_id, self.stage(rows, batch_id).schema)

    def stage(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write and return an uncommitted batch. Raises ``FileExistsError`` if it is already committed."""
        if exists(self.spark, self._marker(batch_id)):
            raise FileExistsError(self._folder(batch_id))
        return write_parquet(rows, self._folder(batch_id))

    def commit(self, batch_id: int, schema: StructType) -> None:
        """Write the commit marker for a staged batch."""
        commit_json(self.spark, self._marker(batch_id), schema.jsonValue())

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given committed batches, or all of them by default."""
        batch_ids = self.batches() if batch_ids is None else list(batch_ids)
        if not batch_ids and self.schema is None:
            raise FileNotFoundError(f"No complete batch at {self.path}")
        schema = self.schema or StructType.fromJson(
            read_json(self.spark, self._marker(batch_ids[-1]))
        )
        return read_parquet(
            self.spark, [self._folder(batch_id) for batch_id in batch_ids], schema
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/_complete/{batch_id}.json"
