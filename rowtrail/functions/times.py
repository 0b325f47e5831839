"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's ``date_trunc`` and ``date_format`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal with microsecond precision."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            "Logged times have no zone; pass the time as the database's clock shows it"
        )
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def floor_time(column: str, bucket_seconds: int) -> Column:
    """Round a timestamp column down to the start of its ``bucket_seconds``-wide time bucket."""
    epoch_seconds = f"CAST({column} - {_EPOCH} AS DECIMAL(20, 6))"
    return expr(
        f"{column} - CAST(pmod({epoch_seconds}, {bucket_seconds}) AS INTERVAL SECOND)"
    )


def target_time(
    at: datetime | None, offset: timedelta | None, now: datetime | None = None
) -> datetime:
    """Return the recovery target time: ``at`` if provided, otherwise ``now`` minus ``offset``."""
    if at is not None:
        return at
    if offset is None:
        raise ValueError("Give a time or an offset to recover to")
    return (now or datetime.now()) - offset
