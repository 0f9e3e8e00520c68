"""Write CSV files with headers to one small partition directory per key.

Without its native library, Hadoop spawns a ``chmod`` process for every file and directory it creates on a
mounted disk, which takes far longer than writing a small file. On mounted disks, tasks therefore write the
Spark-formatted lines directly. All other file systems use Spark's writer, which produces identical bytes.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.names import quoted
from gridloom.sources.files import CSV_DIALECT, WHOLE_SECONDS, fresh_writer
from gridloom.sources.filesystem import mounted_path

_OPTIONS = {**CSV_DIALECT, "timestampNTZFormat": WHOLE_SECONDS}
# Spark's placeholder for null in partition directory names.
_NULL_KEY = "__HIVE_DEFAULT_PARTITION__"


def write_csv_folders(
    df: DataFrame, empty_keys: DataFrame, key: str, output_dir: str
) -> None:
    """Write each integer key's rows to ``<output_dir>/<key>=<id>``, with header-only files for ``empty_keys``.

    ``df`` must be sorted by key within partitions. ``output_dir`` must be new and not be read until this returns.
    """
    spark = df.sparkSession
    columns = df.drop(key).columns
    local_path = mounted_path(spark, output_dir)
    if local_path is None:
        fresh_writer(df).options(**_OPTIONS).partitionBy(key).csv(output_dir)
        # Spark needs a row to create a file. A null column named after the header gives a blank row that is skipped.
        placeholders = empty_keys.select(
            key, F.lit(None).cast("string").alias(",".join(columns))
        )
        fresh_writer(placeholders).partitionBy(key).csv(
            output_dir, mode="append", sep="\t", header=True
        )
        return

    Path(local_path).mkdir(parents=True)
    (header,) = (
        spark.range(1, numPartitions=1)
        .select(_to_csv_line(*map(F.lit, columns)))
        .first()
    )
    lines = df.select(key, _to_csv_line(*map(quoted, columns))).union(
        empty_keys.select(key, F.lit(b""))
    )
    lines.toDF("id", "line").mapInArrow(
        partial(_write_partition_files, f"{local_path}/{key}=", header), "n_files long"
    ).collect()


def _to_csv_line(*fields: Column | str) -> Column:
    return F.concat_ws("", F.to_csv(F.struct(*fields), _OPTIONS), F.lit("\n")).cast(
        "binary"
    )


def _write_partition_files(
    prefix: str, header: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Atomically write one file per key, using deterministic names so that task retries are idempotent."""
    partition_id = TaskContext.get().partitionId()
    temp_name = f".{uuid.uuid4().hex}.draft"
    n_files = 0
    for key, chunks in groupby(_iter_key_chunks(batches), itemgetter(0)):
        partition_dir = Path(f"{prefix}{_NULL_KEY if key is None else key}")
        partition_dir.mkdir(exist_ok=True)
        with open(partition_dir / temp_name, "wb") as file:
            file.write(header)
            file.writelines(chunk for _, chunk in chunks)
        (partition_dir / temp_name).replace(
            partition_dir / f"part-{partition_id:05}-{n_files:05}.csv"
        )
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})


def _iter_key_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int | None, bytes]]:
    """Yield the key and concatenated CSV lines for each run of equal keys in each batch."""
    for batch in batches:
        key_runs = pc.run_end_encode(batch["id"])
        grouped = pa.ListArray.from_arrays(
            [0, *key_runs.run_ends.to_pylist()], batch["line"]
        )
        yield from zip(
            key_runs.values.to_pylist(),
            pc.binary_join(grouped, pa.scalar(b"", batch["line"].type)).to_pylist(),
        )
