"""Extract, clean and load data from the paginated source into the raw, processed and model-ready zones."""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame

from gridloom.jobs.ingest import PageSource, partition_by_run
from gridloom.operators.cleaning import clean_readings
from gridloom.operators.ordering import build_range_filters
from gridloom.sources.pages import assemble_runs
from gridloom.sources.zones import LINEAGE_COLUMNS, ZONES, Zones

# Approximate number of runs fetched and committed per batch. An interruption loses at most one batch of work.
RUNS_PER_COMMIT = 50_000


def run_etl(
    runs: DataFrame,
    source: PageSource,
    zones: Zones,
    runs_per_commit: int = RUNS_PER_COMMIT,
) -> DataFrame:
    """Process every run through all zones, and return one status row per run.

    This is the scheduler entry point, and it is safe to retry after any interruption: runs with a
    complete raw snapshot are not refetched, incomplete zones are loaded from the upstream zone,
    and completed work is left untouched. A failed run writes nothing and gets status 500.
    """
    failures = extract(runs, source, zones, runs_per_commit)
    for zone in ZONES[1:]:
        for batch_id in pending_batches(zones, zone):
            promote(zones, zone, batch_id)
    return _get_run_statuses(runs, failures, zones)


def extract(
    runs: DataFrame,
    source: PageSource,
    zones: Zones,
    runs_per_commit: int = RUNS_PER_COMMIT,
) -> DataFrame:
    """Fetch and land runs that have no raw snapshot, in ``run_id`` order. Returns each run's ``failure``."""
    pending_runs = runs.join(zones.ledger("raw"), "run_id", "left_anti")
    range_filters = build_range_filters(
        pending_runs, "run_id", ceil(pending_runs.count() / runs_per_commit)
    )
    return reduce(
        DataFrame.union,
        [
            _extract_group(pending_runs.filter(predicate), source, zones)
            for predicate in range_filters
        ],
    )


def pending_batches(zones: Zones, zone: str) -> list[int]:
    """Return the batches committed in the upstream zone but not yet in ``zone``."""
    return sorted(
        set(zones.log(_upstream_zone(zone)).batches()) - set(zones.log(zone).batches())
    )


def promote(zones: Zones, zone: str, batch_id: int) -> None:
    """Load one batch of snapshots from the upstream zone into ``zone``, sorted by period."""
    upstream = _upstream_zone(zone)
    df = zones.log(upstream).read([batch_id])
    df = (
        partition_by_run(clean_readings(df, LINEAGE_COLUMNS), "period")
        if upstream == "raw"
        else df
    )
    zones.land(zone, batch_id, zones.ledger(upstream, [batch_id]), df)


def _upstream_zone(zone: str) -> str:
    if zone not in ZONES[1:]:
        raise ValueError(f"Cannot promote to {zone!r}; choose from {ZONES[1:]}")
    return ZONES[ZONES.index(zone) - 1]


def _extract_group(runs: DataFrame, source: PageSource, zones: Zones) -> DataFrame:
    outcomes, records = assemble_runs(runs, source(runs))
    successful_runs = outcomes.filter("failure IS NULL").withColumnRenamed(
        "started_at", "stamp"
    )
    if not successful_runs.isEmpty():
        raw_df = partition_by_run(
            successful_runs.select("run_id", "stamp").join(records, "run_id"),
            "position",
        )
        zones.land("raw", zones.log("raw").next_batch(), successful_runs, raw_df)
    return outcomes.select("run_id", "failure")


def _get_run_statuses(runs: DataFrame, failures: DataFrame, zones: Zones) -> DataFrame:
    return (
        runs.join(failures, "run_id", "left")
        .join(
            zones.ledger("raw").selectExpr(
                "run_id", "pages_read", "n_rows AS raw_rows"
            ),
            "run_id",
            "left",
        )
        .join(
            zones.ledger("processed").selectExpr("run_id", "n_rows AS cleaned_rows"),
            "run_id",
            "left",
        )
        .selectExpr(
            "run_id",
            "if(failure IS NULL, 200, 500) AS status_code",
            "failure",
            "pages_read",
            "raw_rows",
            "cleaned_rows",
            "coalesce('Run failed: ' || failure, 'Landed ' || raw_rows || ' records') AS message",
        )
    )
