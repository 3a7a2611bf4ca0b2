"""Helpers for timezone-naive event times, all independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Network timestamps are seconds since this epoch, not the Unix epoch.
NETWORK_EPOCH = datetime(2021, 1, 1)
FIRST_SECOND = (datetime.min - NETWORK_EPOCH) // timedelta(seconds=1)
LAST_SECOND = (datetime.max - NETWORK_EPOCH) // timedelta(seconds=1)


def event_time(seconds_col: str) -> Column:
    """Convert seconds since the network epoch to a timestamp; null outside the years 1 to 9999."""
    return F.expr(
        f"CASE WHEN {seconds_col} BETWEEN {FIRST_SECOND} AND {LAST_SECOND} "
        f"THEN TIMESTAMP_NTZ '{NETWORK_EPOCH}' + {seconds_col} * INTERVAL '1' SECOND END"
    )


def month_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.expr(f"trunc(CAST({timestamp_col} AS DATE), 'month')")


def week_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the Monday on or before its date."""
    return F.expr(f"trunc(CAST({timestamp_col} AS DATE), 'week')")


def format_iso_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2024-03-09T07:05:00``.

    Avoids ``date_format``, which uses the session time zone and shifts times in a DST gap.
    """
    return F.expr(f"replace(CAST({timestamp_col} AS STRING), ' ', 'T')")
