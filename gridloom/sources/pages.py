"""Parse responses from the paginated JSON API and assemble the pages into runs."""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.clock import (
    API_PERIOD_LENGTHS,
    API_PERIOD_PATTERN,
    parse_period,
)
from gridloom.functions.numbers import parse_number
from gridloom.operators.joins import join_lookup
from gridloom.sources.tables import SOURCE_FIELDS
from gridloom.workspace import checkpoint

PAGE_KEY = ("run_id", "page_offset")

# Spark ignores trailing content after a root object, so the body is parsed as the first of two array elements.
# The second is a random sentinel (``seal``), which is found at that index only if the body is a single JSON value.
_ENVELOPE_SCHEMA = "parts array<struct<response: struct<data: array<{record}>>, seal: string>>, corrupt string"
_RECORD_TYPE = "map<string, string>"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Matches numeric field values that Spark would reformat, such as 1.50, 1e3 and -0.
_REFORMATTED_NUMBER_PATTERN = r'"(?<=\w")(\s*+:\s*+)(-?(?:0|[1-9]\d*)(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+)|-0)(?=\s*[,}])'


class FetchedRuns(NamedTuple):
    """The results of a set of fetch runs.

    Attributes:
        outcomes: one row per run, with either its ``failure`` or its ``pages_read`` and ``n_rows``.
        records: the typed records of the successful runs, with ``run_id`` and ``position``.
    """

    outcomes: DataFrame
    records: DataFrame


def parse_pages(pages: DataFrame, numbers_as_written: bool = False) -> DataFrame:
    """Deduplicate and parse pages, returning each one's ``records`` or its ``fault`` (http_error or bad_body).

    An array element that is not a JSON object keeps its position as a record with no fields.
    """
    body = (
        F.regexp_replace("body", _REFORMATTED_NUMBER_PATTERN, '"$1"$2"')
        if numbers_as_written
        else F.col("body")
    )
    # Parsing elements individually is slower, so it is only a fallback for pages that fail to parse as a whole.
    fallback = F.transform(
        _parse_response_data(body, "variant"),
        lambda entry: F.try_variant_get(entry, "$", _RECORD_TYPE),
    )
    records = F.when(
        F.col("http_status") < 400,
        F.coalesce(_parse_response_data(body, _RECORD_TYPE), fallback),
    )
    error_type = F.when(F.col("http_status") >= 400, "http_error").when(
        F.isnull("records"), "bad_body"
    )
    return (
        pages.dropDuplicates(list(PAGE_KEY))
        # The explode makes Spark parse the body once, instead of again in every downstream filter.
        .select(
            *PAGE_KEY, "http_status", F.explode_outer(F.array(records)).alias("records")
        ).select(*PAGE_KEY, error_type.alias("fault"), "records")
    )


def period_lengths(records: Column) -> Column:
    """Return the distinct lengths of the records' period strings, using 0 for an unparseable period."""
    periods = F.array_distinct(
        F.array_compact(F.transform(records, lambda record: record["period"]))
    )
    return F.array_distinct(
        F.transform(
            periods,
            lambda text: F.nvl2(
                parse_period(text, API_PERIOD_PATTERN), F.length(text), F.lit(0)
            ),
        )
    )


def has_bad_period(lengths: Column, frequency: Column) -> Column:
    """Check whether any of ``period_lengths`` is invalid for the frequency. Unknown frequencies default to hourly."""
    length_cases = (
        F.when(frequency == name, length) for name, length in API_PERIOD_LENGTHS.items()
    )
    expected_length = F.coalesce(*length_cases, F.lit(API_PERIOD_LENGTHS["hourly"]))
    return F.exists(lengths, lambda length: length != expected_length)


def text_records(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per record: ``record_no``, the known fields as strings and ``other_fields``."""
    record = F.col("record")
    known_fields = [record[field].alias(name) for name, field in SOURCE_FIELDS.items()]
    other_fields = F.map_filter(
        record, lambda field, _: ~field.isin(*SOURCE_FIELDS.values())
    )
    return parsed_pages.select(
        *PAGE_KEY, F.posexplode("records").alias("record_no", "record")
    ).select(*PAGE_KEY, "record_no", *known_fields, other_fields.alias("other_fields"))


def typed_records(parsed_pages: DataFrame) -> DataFrame:
    """Return ``text_records`` with the period parsed as a timestamp and the value as a number."""
    return text_records(parsed_pages).withColumns(
        {
            "period": parse_period(F.col("period"), API_PERIOD_PATTERN),
            "value": parse_number(F.col("value")),
        }
    )


def pages_of(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Filter the logged pages to those that belong to ``runs``."""
    return join_lookup(pages, runs.select("run_id"), ["run_id"], "left_semi")


def assemble_runs(runs: DataFrame, pages: DataFrame) -> FetchedRuns:
    """Determine each run's outcome and extract the records of the successful runs.

    A run requires every page from offset 0 through the first partial page, up to its page limit. It
    fails on the first required page that is missing (missing_page) or has an error. Otherwise, it fails
    if any period is not a valid timestamp for its frequency (bad_period).
    """
    parsed_pages = checkpoint(
        parse_pages(pages).withColumn("lengths", period_lengths(F.col("records")))
    )
    last_required_page = F.min(
        F.expr(
            "if(fault IS NOT NULL OR n_records < page_length, page_no, max_pages - 1)"
        )
    )
    run_stats = (
        parsed_pages.selectExpr(
            *PAGE_KEY, "fault", "lengths", "array_size(records) AS n_records"
        )
        .join(runs, "run_id")
        .withColumn("bad_period", has_bad_period(F.col("lengths"), F.col("frequency")))
        .withColumn("page_no", F.expr("try_divide(page_offset, page_length)"))
        .filter("page_no = floor(page_no) AND page_no >= 0 AND page_no < max_pages")
        .withColumn(
            "last_needed", last_required_page.over(Window.partitionBy("run_id"))
        )
        .filter("page_no <= last_needed")
        .groupBy("run_id")
        .agg(
            F.expr("int(count(*)) AS n_pages"),
            F.expr("sum(n_records) AS n_records"),
            F.expr("count(*) > max(last_needed) AS is_unbroken"),
            F.expr(
                "coalesce(max(fault), if(bool_or(bad_period), 'bad_period', NULL)) AS fault"
            ),
        )
    )
    failure = F.expr("if(is_unbroken OR max_pages < 1, fault, 'missing_page')")
    pages_read, n_rows = (
        F.when(failure.isNull(), F.zeroifnull(count_col))
        for count_col in ("n_pages", "n_records")
    )
    results = {"failure": failure, "pages_read": pages_read, "n_rows": n_rows}
    outcomes = checkpoint(
        runs.join(run_stats, "run_id", "left")
        .withColumns(results)
        .select(*runs.columns, *results)
    )

    successful_runs = outcomes.filter("failure IS NULL").select(
        "run_id", "page_length", "pages_read"
    )
    valid_pages = join_lookup(
        parsed_pages, successful_runs, ["run_id"], "inner"
    ).filter(
        "page_offset >= 0 AND page_offset % page_length = 0 AND page_offset DIV page_length < pages_read"
    )
    position = (F.col("page_offset").cast("long") + F.col("record_no")).alias(
        "position"
    )
    return FetchedRuns(
        outcomes,
        typed_records(valid_pages).select(
            "run_id", position, *SOURCE_FIELDS, "other_fields"
        ),
    )


def audit_overlaps(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each run's pages, records and readings duplicated across pages because of shifting offsets."""
    parsed_pages = checkpoint(parse_pages(pages, numbers_as_written=True))
    page_counts = parsed_pages.selectExpr(
        "run_id",
        "1 AS n_pages",
        "int(fault IS NOT NULL) AS n_bad_pages",
        "array_size(records) AS n_records",
    )
    overlaps = (
        text_records(parsed_pages)
        .dropna(subset=["period", "type_name"])
        .groupBy("run_id", "period", "type_name")
        .agg(
            F.expr("int(min(page_offset) < max(page_offset)) AS n_overlapping"),
            F.expr(
                "int(count(value) > 0 AND (count(value) < count(*) OR min(value) < max(value))) AS n_conflicting"
            ),
        )
        .filter("n_overlapping = 1")
    )
    count_cols = (
        "n_pages",
        "n_bad_pages",
        "n_records",
        "n_overlapping",
        "n_conflicting",
    )
    totals = (
        page_counts.unionByName(overlaps, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    return (
        runs.select("run_id", "respondent")
        .join(totals, "run_id", "left")
        .fillna(0, list(count_cols))
    )


def _parse_response_data(body: Column, element_type: str) -> Column:
    """Parse the ``response.data`` array. Returns null if the JSON is invalid or any element is not ``element_type``."""
    sentinel = uuid.uuid4().hex
    envelope = F.concat(
        F.lit('{"parts":['), body, F.lit(f',{{"seal":"{sentinel}"}}]}}')
    )

    def extract_data(parsed: Column) -> Column:
        is_valid = parsed.corrupt.isNull() & (F.get(parsed.parts, 1).seal == sentinel)
        return F.when(is_valid, parsed.parts[0].response.data)

    return F.transform(
        F.array(
            F.from_json(
                envelope, _ENVELOPE_SCHEMA.format(record=element_type), _STRICT_JSON
            )
        ),
        extract_data,
    )[0]
