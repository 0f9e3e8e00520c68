"""Null-safe joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    MapType,
    StringType,
    StructType,
)

from gridloom.functions.names import quoted
from gridloom.session import block_rows, broadcast_rows
from gridloom.workspace import checkpoint

# Nominal row size. Wider rows count as multiple rows when checking a lookup against the broadcast threshold.
ROW_BYTES = 128


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. The result keeps the key columns of ``left``."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    conditions = [
        F.expr(f"{quoted(key)} <=> {alias}") for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if ``df`` is small, else a sort-merge join. ``n_rows`` is an upper bound on its size."""
    return df.hint(
        "broadcast" if n_rows <= broadcast_rows(df.sparkSession) else "merge"
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    n_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have one row per key.

    The lookup is checkpointed and measured unless its row count ``n_rows`` is given. A small lookup is
    broadcast. Otherwise skewed keys are salted to distribute them across tasks, and their lookup rows are
    replicated for every salt value.
    """
    if n_rows is None:
        lookup = checkpoint(lookup)
        n_rows = _size_weighted_count(lookup)
    if n_rows <= broadcast_rows(df.sparkSession):
        return null_safe_join(df, F.broadcast(lookup), keys, how)

    skewed_keys = checkpoint(_estimate_salts_per_key(df, keys))
    skewed_keys = broadcast_if_small(skewed_keys, skewed_keys.count())
    n_salts = F.coalesce("_salts", F.lit(1))
    hashable_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), n_salts)
    salted = (
        null_safe_join(df, skewed_keys, keys).withColumn("_salt", salt).drop("_salts")
    )
    replicated = null_safe_join(lookup, skewed_keys, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return null_safe_join(
        salted, replicated.drop("_salts").hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _size_weighted_count(df: DataFrame) -> int:
    """Return the row count or the size of the variable-length columns in units of ``ROW_BYTES``, if greater."""
    var_length_types = (ArrayType, BinaryType, MapType, StringType, StructType)
    string_exprs = [
        f"string({quoted(field.name)})"
        for field in df.schema
        if isinstance(field.dataType, var_length_types)
    ]
    n_rows, *byte_counts = df.selectExpr(
        "count(*)", *(f"sum(octet_length({expr}))" for expr in string_exprs)
    ).first()
    return max(n_rows, sum(filter(None, byte_counts)) // ROW_BYTES)


def _estimate_salts_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate from a sample the number of salt buckets for each key whose row count exceeds the block size."""
    block_size = block_rows(df.sparkSession)
    fraction = min(1.0, 32 / block_size)
    return (
        df.sample(fraction, seed=0)
        .groupBy(*map(quoted, keys))
        .agg(F.ceil(F.count("*") / (fraction * block_size)).alias("_salts"))
        .filter("_salts > 1")
    )
