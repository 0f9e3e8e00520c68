"""Safe references to columns whose names contain hyphens, spaces or dots."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing from ``df``. Matching is case-sensitive."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order. Booleans do not count as numeric."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]
