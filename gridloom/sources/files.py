"""CSV and Parquet readers and writers, with options for lossless CSV round trips."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.functions.clock import parse_period
from gridloom.functions.names import require_columns
from gridloom.functions.numbers import parse_number
from gridloom.session import block_rows, overridden, task_count
from gridloom.sources.filesystem import list_names, move
from gridloom.sources.tables import rename_source_fields

WHOLE_SECONDS = "yyyy-MM-dd HH:mm:ss"
MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Sibling directory that archives an output's previous versions. It is hidden from Spark's readers.
REPLACED = "_replaced"

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# On a mounted disk, Hadoop writes a hidden checksum file for every file, which doubles the cost of small files.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write CSV with a header, replacing any previous output. An empty DataFrame produces only a header.

    Values may contain line breaks, so the files are not splittable. Each is therefore capped at ``block_rows`` rows.
    """
    options = {
        "timestampNTZFormat": MICROSECONDS,
        "maxRecordsPerFile": block_rows(df.sparkSession),
    }
    with _staged_overwrite(df.sparkSession, path) as staging_dir:
        df.write.options(**CSV_DIALECT, **options).csv(staging_dir, mode="append")
    return path


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV with a header, as strings unless given a schema. An empty field is null; ``""`` is an empty string."""
    # Spark reads any field equal to nullValue as null, so use a sentinel that cannot occur in the data.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    )
    with _limit_listing_parallelism(spark):
        return reader.csv(path, schema=schema)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Write Parquet, replacing any previous output, and return a DataFrame backed by the written files."""
    with _staged_overwrite(df.sparkSession, path, partition_by) as staging_dir:
        df.write.options(**options).partitionBy(*partition_by).parquet(
            staging_dir, mode="append"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using the v2 output committer, for a new directory that is read only after commit."""
    return df.write.options(**_NO_CHECKSUM_FILES).option(
        "mapreduce.fileoutputcommitter.algorithm.version", 2
    )


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet directories with an explicit schema."""
    if not paths:
        return empty_table(spark, schema)
    with _limit_listing_parallelism(spark):
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


def read_readings(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Load readings from Parquet, or from CSV files that share one schema and use the source's field names.

    For CSV, a non-numeric value becomes null, but an unparseable period fails the job.
    """
    if file_format != "csv":
        return spark.read.format(file_format).load(path)
    raw_df = rename_source_fields(read_csv(spark, path))
    require_columns(raw_df, ("period", "value"))
    period = F.col("period")
    error = F.when(
        period != "", F.raise_error(F.concat(F.lit("Not a period: "), period))
    )
    return raw_df.withColumns(
        {
            "period": F.coalesce(parse_period(period), error),
            "value": parse_number(F.col("value")),
        }
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def _staged_overwrite(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> Iterator[str]:
    """Yield an empty directory to write to, whose contents end up at ``path`` if the block succeeds.

    Any previous output stays readable until then, and is afterwards archived under ``REPLACED``. Raises
    ``FileExistsError`` if ``path`` contains anything other than a previous output.
    """
    names = list_names(spark, path)
    output_prefixes = ("_", ".", f"{partition_by[0]}=" if partition_by else "part-")
    if not all(name.startswith(output_prefixes) for name in names):
        raise FileExistsError(f"{path} holds files that are not an earlier output")
    if not names:
        yield path
        return
    parent, name = posixpath.split(path.rstrip("/"))
    archive_path = posixpath.join(parent, REPLACED, f"{name}-{uuid.uuid4().hex}")
    yield f"{archive_path}.draft"
    move(spark, path, archive_path)
    move(spark, f"{archive_path}.draft", path)


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism. Spark's default of one task per directory costs more than reading small ones."""
    return overridden(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": task_count(spark)},
    )
