"""Column expressions and conventions shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.names import quoted

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces."""
    return F.col(quoted(name))


def sanitized_text_col(name: str) -> Column:
    """Return a text column with nulls mapped to empty strings and invalid UTF-8 to the replacement character."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def extract_words(text: Column) -> Column:
    """Return the ``WORD_PATTERN`` matches in order. Splitting on one character is twice as fast as regex extraction."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def has_word(text: Column) -> Column:
    """Return whether the text contains any character other than ASCII whitespace."""
    return F.btrim(text, F.lit(string.whitespace)) != ""


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def nest_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_cols`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items())
    )


def unnest_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by ``nest_row`` and append ``result_cols``, replacing any with the same name."""
    replaced = {name.lower() for name in result_cols}
    passthrough_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )
