"""Clean raw CSV objects independently, so a malformed file or record never blocks the others."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.calendar import time_features
from gridloom.functions.clock import parse_period
from gridloom.functions.numbers import parse_number
from gridloom.operators.cleaning import READING_COLUMNS, clean_readings
from gridloom.sources.csv_objects import (
    field_text,
    has_columns,
    column_index,
    parse_objects,
    unquote,
)
from gridloom.sources.datasets import stamp_now
from gridloom.sources.files import empty_table, write_csv, write_parquet
from gridloom.sources.snapshots import CsvSnapshots
from gridloom.sources.tables import SOURCE_FIELDS, rename_source_fields
from gridloom.workspace import checkpoint

logger = logging.getLogger(__name__)


def validate_files(objects: DataFrame) -> DataFrame:
    """Return one row per object with its row and column counts, ``status`` and complete, parsed ``readings``.

    The status is missing_column if any of the three reading columns is missing, bad_period if a
    complete reading has an invalid period, and ok otherwise.
    """
    required_fields = {name: SOURCE_FIELDS[name] for name in READING_COLUMNS}

    def parse_reading(record: Column) -> Column:
        period, type_name, value = (
            field_text(record, F.col(f"{name}_at")) for name in READING_COLUMNS
        )
        return F.struct(
            period.isNotNull().alias("is_dated"),
            parse_period(period).alias("period"),
            type_name.alias("type_name"),
            parse_number(value).alias("value"),
        )

    complete_readings = F.filter(
        F.transform("records", parse_reading),
        lambda row: row.is_dated & row.type_name.isNotNull() & row.value.isNotNull(),
    )
    status = (
        F.when(~has_columns(required_fields.values()), "missing_column")
        .when(F.exists("readings", lambda row: row.period.isNull()), "bad_period")
        .otherwise("ok")
    )
    return (
        parse_objects(objects)
        .withColumns(
            {
                f"{name}_at": column_index(field)
                for name, field in required_fields.items()
            }
        )
        .withColumn("readings", F.explode(F.array(complete_readings)))
        .select(
            "file_id",
            "object_key",
            status.alias("status"),
            F.size("records").cast("long").alias("rows_before"),
            F.size("header").alias("columns_before"),
            "readings",
        )
    )


def audit_files(validated_df: DataFrame) -> DataFrame:
    """Report row and column counts per ``validate_files`` row, before cleaning and, for valid files, after."""
    is_ok = F.col("status") == "ok"
    cleaned_counts = {
        "rows_after": F.when(is_ok, F.size("readings").cast("long")),
        "columns_after": F.when(
            is_ok, len(READING_COLUMNS) + len(time_features(F.col("period")))
        ),
    }
    return validated_df.withColumns(cleaned_counts).drop("readings")


def clean_files(objects: DataFrame, root: str, name: str = "cleaned") -> DataFrame:
    """Write each valid file's cleaned rows, sorted by period, and return all cleaned rows.

    Output is stored as ``CsvSnapshots`` under ``<root>/processed/<name>``, where rejecting a file
    invalidates its previous output. An audit of all files, including rejection reasons, is written to
    ``<root>/audit/<name>``. A timestamp is appended to names that do not end in ``.csv``.
    """
    name = name if name.endswith(".csv") else f"{name}_{stamp_now()}.csv"
    validated_df = checkpoint(validate_files(objects))
    cleaned_df = clean_readings(
        validated_df.filter("status = 'ok'").select("file_id", F.inline("readings")),
        ["file_id"],
    )
    # Each file is still in a single partition, so sorting it needs no shuffle.
    sorted_df = cleaned_df.sortWithinPartitions("file_id", "period").withColumnsRenamed(
        SOURCE_FIELDS
    )
    audit_df = audit_files(validated_df)
    snapshots = _processed_snapshots(objects.sparkSession, root, name)
    output_path = snapshots.replace(
        audit_df.withColumnRenamed("rows_after", "n_rows"), sorted_df
    )

    write_csv(audit_df, f"{root}/audit/{name}")
    status_counts = audit_df.groupBy("status").agg(
        F.count("*"), F.sum("rows_before"), F.sum("rows_after")
    )
    for status, n_files, rows_before, rows_after in status_counts.collect():
        logger.info(
            "%s: %d files with %d rows before and %d after cleaning",
            status,
            n_files,
            rows_before,
            rows_after or 0,
        )
    logger.info("Saved cleaned files to %s", output_path)
    return cleaned_df


def read_cleaned(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current rows of all files written by ``clean_files`` under ``name``, which must end in ``.csv``."""
    template_df = clean_readings(
        empty_table(spark, "period timestamp_ntz, type_name string, value double")
    )
    return rename_source_fields(
        _processed_snapshots(spark, root, name).read(
            template_df.withColumnsRenamed(SOURCE_FIELDS).schema
        )
    )


def load_with_quarantine(objects: DataFrame, root: str) -> DataFrame:
    """Parse records from files with any column layout, and return each with its ``problem``, if any.

    Writes valid records to ``<root>/records``, invalid records with their original fields to
    ``<root>/quarantine``, and files missing a period or value column to ``<root>/rejected_files``.
    """
    columns = ("period", "respondent", "type_name", "value")
    has_required_columns = has_columns(("period", "value"))
    files = checkpoint(
        parse_objects(objects).withColumns(
            {f"{n}_at": column_index(SOURCE_FIELDS[n]) for n in columns}
        )
    )
    rejected_df = write_parquet(
        files.filter(~has_required_columns).select("file_id", "object_key", "header"),
        f"{root}/rejected_files",
    )
    logger.info("%d files lack a required column", rejected_df.count())

    record = F.col("record")
    raw_fields = {name: field_text(record, F.col(f"{name}_at")) for name in columns}
    problem = (
        F.when(F.size(record) != F.size("header"), "wrong_width")
        .when(F.isnull("period") & raw_fields["period"].isNotNull(), "bad_period")
        .when(F.isnull("value") & raw_fields["value"].isNotNull(), "bad_value")
    )
    has_problem = F.isnotnull("problem")
    output_columns = ["file_id", "record_no", *columns]
    records = checkpoint(
        files.filter(has_required_columns)
        .select("*", F.posexplode("records").alias("place", "record"))
        .withColumns(
            raw_fields
            | {
                "period": parse_period(raw_fields["period"]),
                "value": parse_number(raw_fields["value"]),
            }
        )
        .withColumns({"record_no": F.col("place") + 1, "problem": problem})
        .select(
            *output_columns,
            "problem",
            F.when(has_problem, F.col("header")).alias("header"),
            F.when(has_problem, F.transform(record, unquote)).alias("fields"),
        )
    )
    write_parquet(
        records.filter(~has_problem).select(*output_columns), f"{root}/records"
    )
    write_parquet(records.filter(has_problem), f"{root}/quarantine")
    return records.select(*output_columns, "problem")


def _processed_snapshots(spark: SparkSession, root: str, name: str) -> CsvSnapshots:
    return CsvSnapshots(spark, f"{root}/processed/{name}", "file_id")
