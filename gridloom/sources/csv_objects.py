"""Parse CSV objects whose headers may differ.

Spark's CSV reader applies one schema to all files. Here each object is a row (``file_id``,
``object_key``, ``content``) that is parsed with regular expressions, and its columns are resolved by name.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.session import task_count

# A field is either quoted, with embedded quotes doubled, or extends to the next comma or line ending.
_FIELD = r'(?:"(?:[^"]++|"")*+"?)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = r'\A"((?:[^"]++|"")*+)"?'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_objects(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as CSV objects, each identified by a hash of its file path.

    Spark skips zero-byte files.
    """
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_path AS object_key",
        "value AS content",
    )


def parse_objects(objects: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header`` (column names) and ``records`` (arrays of raw fields).

    Blank lines are skipped, and quoted fields may contain commas and line breaks.
    """
    lines = F.regexp_extract_all(
        F.ltrim("content", F.lit(_BYTE_ORDER_MARK)), F.lit(_RECORD), 0
    )
    table = F.transform(
        lines,
        lambda line: F.regexp_extract_all(
            F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
        ),
    )
    passthrough_columns = [name for name in objects.columns if name != "content"]
    header_and_records = F.struct(
        F.transform(F.flatten(F.slice("table", 1, 1)), unquote).alias("header"),
        F.slice("table", 2, F.size("table")).alias("records"),
    )
    # Generator expressions stop downstream filters from being pushed down and repeating the parsing.
    return (
        objects.repartition(task_count(objects.sparkSession), "file_id")
        .select(*passthrough_columns, F.explode(F.array(table)).alias("table"))
        .select(*passthrough_columns, F.inline(F.array(header_and_records)))
    )


def unquote(raw: Column) -> Column:
    """Strip a raw field's enclosing quotes, if any, and unescape the doubled quotes inside them."""
    unescaped = F.replace(
        F.regexp_replace(raw, _QUOTED_FIELD, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(raw.startswith('"'), unescaped).otherwise(raw)


def has_columns(names: Iterable[str]) -> Column:
    """Check whether a parsed object's header contains an exact match for each of ``names``."""
    return F.size(F.array_except(F.lit(list(names)), "header")) == 0


def column_index(name: str) -> Column:
    """Return the zero-based index of a column in a parsed object's header, or -1 if it is missing."""
    return F.array_position("header", name).cast("int") - 1


def field_text(record: Column, index: Column) -> Column:
    """Return the record's unquoted field at ``index``, or null if it is empty or missing."""
    raw = F.get(record, index)
    return F.when(~raw.isin("", '""', '"'), unquote(raw))
