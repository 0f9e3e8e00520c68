"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "fuel_readings": (
        "reading_id bigint, fetched_at timestamp_ntz, period timestamp_ntz, respondent string, "
        "respondent_name string, fueltype string, type_name string, value double, value_units string"
    ),
    "demand_readings": (
        "demand_id bigint, fetched_at timestamp_ntz, period timestamp_ntz, respondent string, value double"
    ),
    "fetch_runs": (
        "run_id bigint, started_at timestamp_ntz, respondent string, frequency string, page_length int, max_pages int"
    ),
    "api_pages": "run_id bigint, page_offset int, received_at timestamp_ntz, http_status int, body string",
    "raw_files": "file_id bigint, object_key string, written_at timestamp_ntz, content string",
    "dashboard_requests": (
        "request_id bigint, requested_at timestamp_ntz, respondent string, date_from date, date_to date"
    ),
    "fuel_types": "fueltype string, type_name string",
}

# Maps column names to source field names.
SOURCE_FIELDS = {
    "period": "period",
    "respondent": "respondent",
    "respondent_name": "respondent-name",
    "fueltype": "fueltype",
    "type_name": "type-name",
    "value": "value",
    "value_units": "value-units",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by ``keys`` if it has fewer partitions than cores, to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, *keys)
    )


def rename_source_fields(df: DataFrame) -> DataFrame:
    """Rename the source's hyphenated fields to the library's column names."""
    return df.withColumnsRenamed(
        {field: name for name, field in SOURCE_FIELDS.items() if field in df.columns}
    )
