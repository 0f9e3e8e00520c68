"""Read and write small metadata files using the same file systems and credentials as the data."""

import json
import uuid
from bisect import bisect_left
from itertools import count
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for a path on the local file system, or ``None`` for any other file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> Any:
    """Load a JSON document. Raises ``FileNotFoundError`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create or overwrite a JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def commit_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically create a JSON document. Raises ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises ``FileExistsError`` if the target already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def committed_numbers(spark: SparkSession, directory: str) -> list[int]:
    """Return the numbers of the ``<number>.json`` commit files in a directory, in ascending order."""
    return sorted(
        int(name.removesuffix(".json"))
        for name in list_names(spark, directory)
        if name.endswith(".json")
    )


def last_committed(spark: SparkSession, directory: str) -> int:
    """Return the latest commit number in the sequence ``1.json``, ``2.json``, ..., or 0 if there is none.

    Uses binary search to avoid listing the directory.
    """

    def is_missing(number: int) -> bool:
        return not exists(spark, f"{directory}/{number}.json")

    upper_bound = next(
        number for number in (2**power for power in count()) if is_missing(number)
    )
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
