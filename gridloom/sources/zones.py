"""The three storage zones that every fetched run passes through."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators.cleaning import clean_readings
from gridloom.operators.joins import join_lookup
from gridloom.operators.versions import latest_per_key
from gridloom.sources.batch_log import BatchLog
from gridloom.sources.files import empty_table, read_parquet, write_parquet

ZONES = ("raw", "processed", "model_ready")
# Lineage columns preserved in every zone.
LINEAGE_COLUMNS = ("run_id", "stamp", "position")
# Ordering columns that determine the latest version of a reading from ``Zones.readings``.
ZONE_VERSION = ("fetched_at", "run_id", "position")

_LEDGER_SCHEMA = "run_id bigint, respondent string, stamp timestamp_ntz, pages_read int, n_rows bigint, batch int"
_RAW_SCHEMA = (
    "run_id bigint, stamp timestamp_ntz, position bigint, period timestamp_ntz, respondent string, "
    "respondent_name string, fueltype string, type_name string, value double, value_units string, "
    "other_fields map<string, string>"
)


@dataclass(frozen=True)
class Zones:
    """The ``raw``, ``processed`` and ``model_ready`` zones under one root directory.

    A snapshot contains the rows of one run in one zone, identified by its ``run_id`` and ``stamp``.
    A bounded group of runs shares a batch of files, because a directory per run and zone would create
    millions of small files. A snapshot becomes visible to the read methods once its batch is committed.
    """

    spark: SparkSession
    root: str

    def log(self, zone: str) -> BatchLog:
        """Return the batch log for a zone."""
        if zone not in ZONES:
            raise ValueError(f"Unknown zone {zone!r}; choose from {ZONES}")
        return BatchLog(self.spark, f"{self.root}/{zone}")

    def land(self, zone: str, batch_id: int, runs: DataFrame, rows: DataFrame) -> None:
        """Write and commit snapshots for ``runs`` (run_id, respondent, stamp, pages_read), replacing partial writes."""
        staged_rows = self.log(zone).stage(rows, batch_id)
        entries = runs.join(
            staged_rows.groupBy("run_id").count(), "run_id", "left"
        ).selectExpr(
            "run_id",
            "respondent",
            "stamp",
            "pages_read",
            "coalesce(count, 0) AS n_rows",
            f"{batch_id} AS batch",
        )
        write_parquet(entries, self._ledger_folder(zone, batch_id))
        self.log(zone).commit(batch_id, rows.schema)

    def ledger(self, zone: str, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Return one row per committed snapshot, even if empty, with its run, respondent, timestamp and row count."""
        batch_ids = self.log(zone).batches() if batch_ids is None else batch_ids
        return read_parquet(
            self.spark,
            [self._ledger_folder(zone, batch_id) for batch_id in batch_ids],
            _LEDGER_SCHEMA,
        )

    def newest(self, zone: str) -> DataFrame:
        """Return the ledger entry of each respondent's latest snapshot, ordered by ``stamp`` and then ``run_id``."""
        return latest_per_key(self.ledger(zone), ["respondent"], ["stamp", "run_id"])

    def find(
        self,
        zone: str,
        run_id: int | None = None,
        respondent: str | None = None,
        at: datetime | None = None,
    ) -> DataFrame:
        """Return the ledger entry of the latest snapshot for ``run_id`` and ``respondent`` as of ``at``, inclusive.

        Filters set to ``None`` are ignored. Raises ``LookupError`` if no committed snapshot matches.
        """
        entries = self.ledger(zone)
        for name, value in (("run_id", run_id), ("respondent", respondent)):
            entries = entries if value is None else entries.filter(F.col(name) == value)
        if at is not None:
            entries = entries.filter(
                F.col("stamp") <= F.lit(at.isoformat()).cast("timestamp_ntz")
            )
        latest_entry = entries.orderBy(F.desc("stamp"), F.desc("run_id")).first()
        if latest_entry is None:
            raise LookupError(
                f"No complete {zone} snapshot for {run_id=}, {respondent=}, {at=}"
            )
        return self.ledger(zone, [latest_entry.batch]).filter(
            F.col("run_id") == latest_entry.run_id
        )

    def read(self, zone: str, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read a zone's committed snapshots, from all batches by default. Snapshots may overlap."""
        if batch_ids := self.log(zone).batches() if batch_ids is None else batch_ids:
            return self.log(zone).read(batch_ids)
        empty_df = empty_table(self.spark, _RAW_SCHEMA)
        return empty_df if zone == "raw" else clean_readings(empty_df, LINEAGE_COLUMNS)

    def snapshot(
        self,
        zone: str,
        run_id: int | None = None,
        respondent: str | None = None,
        at: datetime | None = None,
    ) -> DataFrame:
        """Return the stored rows of the snapshot selected by ``find``, reading only its batch."""
        entry = self.find(zone, run_id, respondent, at).first()
        return self.read(zone, [entry.batch]).filter(F.col("run_id") == entry.run_id)

    def readings(self, zone: str, entries: DataFrame | None = None) -> DataFrame:
        """Read the rows for ledger ``entries`` (all by default), with their run's ``respondent`` and ``fetched_at``."""
        entries = self.ledger(zone) if entries is None else entries
        rows = self.read(zone, entries.agg(F.collect_set("batch")).first()[0])
        rows = rows.drop("respondent").withColumnRenamed("stamp", "fetched_at")
        return join_lookup(
            rows, entries.select("run_id", "respondent"), ["run_id"], "inner"
        )

    def inventory(self) -> DataFrame:
        """Return the ledger entries of all zones, with the value sum and period range of each snapshot."""
        rows = _union_zones(
            lambda zone: self.read(zone).select("run_id", "period", "value")
        )
        snapshot_stats = rows.groupBy("run_id", "zone").agg(
            F.sum("value").alias("value_sum"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
        return (
            _union_zones(self.ledger)
            .join(snapshot_stats, ["run_id", "zone"], "left")
            .fillna(0, ["value_sum"])
        )

    def _ledger_folder(self, zone: str, batch_id: int) -> str:
        return f"{self.root}/ledger/zone={zone}/{batch_id}"


def _union_zones(read_zone: Callable[[str], DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (read_zone(zone).withColumn("zone", F.lit(zone)) for zone in ZONES),
    )
