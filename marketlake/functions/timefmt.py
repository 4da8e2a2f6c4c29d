"""Readable time stamps used by the live feed and the forecaster."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HUMAN_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Pattern a request time must match exactly to be read.
HUMAN_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def human_time(ts: Column, tz: str = "UTC") -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` in zone ``tz``."""
    local = ts if tz == "UTC" else F.from_utc_timestamp(ts, tz)
    return F.date_format(local, HUMAN_FORMAT)


def parse_human_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp; NULL when not that exact form."""
    return F.when(text.rlike(HUMAN_PATTERN), F.try_to_timestamp(text, F.lit(HUMAN_FORMAT)))
