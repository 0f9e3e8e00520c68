"""The 16 calendar features derived from a timestamp."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days of the week are numbered from Monday = 0.
FRIDAY = 4
SATURDAY = 5

# Inclusive hour ranges for the business-hour and peak-hour flags.
BUSINESS_HOURS = (8, 17)
PEAK_HOURS = (16, 20)

# Three months each, starting with December.
SEASONS = ("winter", "spring", "summer", "fall")


def time_features(
    timestamp: Column, weekend_start: int = SATURDAY
) -> dict[str, Column]:
    """Return date parts, their sine and cosine encodings, 0/1 flags and the season, keyed by column name."""
    hour = F.hour(timestamp)
    weekday = F.weekday(timestamp)
    month = F.month(timestamp)
    features = {
        "hour": hour,
        "day_of_week": weekday,
        "day_of_month": F.dayofmonth(timestamp),
        "month": month,
        "quarter": F.quarter(timestamp),
        "year": F.year(timestamp),
    }
    for name, date_part, cycle_length in (
        ("hour", hour, 24),
        ("day", weekday, 7),
        ("month", month, 12),
    ):
        angle = date_part * math.tau / cycle_length
        features |= {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}
    return features | {
        "is_weekend": (weekday >= weekend_start).cast("int"),
        "is_business_hour": hour.between(*BUSINESS_HOURS).cast("int"),
        "is_peak_hour": hour.between(*PEAK_HOURS).cast("int"),
        "season": F.get(F.lit(list(SEASONS)), (month % 12 / 3).cast("int")),
    }
