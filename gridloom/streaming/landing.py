"""Append-only streaming ingestion of typed page records and cleaned readings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.cleaning import clean_readings
from gridloom.sources.pages import (
    PAGE_KEY,
    has_bad_period,
    parse_pages,
    period_lengths,
    typed_records,
)
from gridloom.streaming.job import StreamJob, drop_seen_keys
from gridloom.workspace import checkpoint


@dataclass
class PageIngest(StreamJob):
    """Append each page's typed records to ``raw`` once, and route invalid pages to ``quarantine`` with a reason."""

    table = "api_pages"

    def __post_init__(self) -> None:
        self.raw = self.log("raw")
        self.quarantine = self.log("quarantine")
        self.seen = self.log("seen_pages")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_bad_period = has_bad_period(
            period_lengths(F.col("records")), F.lit("hourly")
        )
        reason = F.coalesce("fault", F.when(is_bad_period, "bad_period"))
        pages_df = parse_pages(drop_seen_keys(batch_df, PAGE_KEY, self.seen, batch_id))
        pages_df = checkpoint(pages_df.withColumn("reason", reason))
        self.raw.append(typed_records(pages_df.filter("reason IS NULL")), batch_id)
        self.quarantine.append(
            pages_df.filter("reason IS NOT NULL").select(*PAGE_KEY, "reason"), batch_id
        )
        self.seen.append(pages_df.select(*PAGE_KEY), batch_id)

    def result(self) -> DataFrame:
        return self.raw.read()


@dataclass
class CleanReadings(StreamJob):
    """Append complete readings, with their time features, to ``processed``."""

    table = "fuel_readings"

    def __post_init__(self) -> None:
        self.processed = self.log("processed")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_readings(stream_df, ["reading_id", "respondent"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.processed.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.processed.read()
