"""Parsing of transaction times.

Transaction times are text ``yyyy-MM-dd HH:mm:ss`` in UTC.  Appending the
zone designator before parsing makes the result independent of the
session time zone; text that does not match the format parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import EVENT_TIME_FORMAT


def parse_utc_time(text: Column | str, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Instant of a UTC time given as text, or null when the text does not parse."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(fmt + "X"))
