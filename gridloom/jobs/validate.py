"""Data quality checks and cleaning steps for the raw zone, with logged metrics."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.fill import count_missing, fill_missing, fillable_columns
from gridloom.operators.outliers import flag_outliers
from gridloom.operators.quality import add_validation_errors
from gridloom.operators.series import Series
from gridloom.sources.files import write_parquet
from gridloom.workspace import checkpoint

logger = logging.getLogger(__name__)


def quarantine_invalid_readings(
    readings: DataFrame, fuel_types: DataFrame, root: str
) -> DataFrame:
    """Divide readings between ``<root>/readings/status=valid`` and ``status=quarantine``, in one pass.

    Logs the count per reason and returns the quarantine.
    """
    status = F.expr("if(size(reasons) = 0, 'valid', 'quarantine')")
    validated = add_validation_errors(readings, fuel_types).withColumn("status", status)
    stored = write_parquet(validated, f"{root}/readings", ["status"])
    quarantined = stored.filter("status = 'quarantine'").drop("status")
    reason_counts = (
        quarantined.select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .count()
    )
    logger.info("Faulty readings by reason: %s", dict(reason_counts.collect()))
    return quarantined


def fill_and_report(
    df: DataFrame, series: Series, strategy: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Run ``fill_missing``, add ``n_filled`` per row, and log the missing value counts before and after."""
    columns = fillable_columns(df, series, strategy) if columns is None else columns
    missing_count = count_missing(columns)
    filled = fill_missing(
        df.withColumn("n_filled", missing_count), series, strategy, columns
    )
    filled = checkpoint(
        filled.withColumn("n_filled", F.col("n_filled") - missing_count)
    )
    n_filled, n_remaining = (
        count or 0
        for count in filled.agg(F.sum("n_filled"), F.sum(missing_count)).first()
    )
    logger.info(
        "Missing values: %d before and %d after %s",
        n_filled + n_remaining,
        n_remaining,
        strategy,
    )
    return filled


def flag_and_report(df: DataFrame, method: str, column: str = "value") -> DataFrame:
    """Run ``flag_outliers`` and log how many rows it flags."""
    flagged = flag_outliers(df, column, method)
    logger.info("Outliers by %s: %d", method, flagged.filter("is_outlier").count())
    return flagged
