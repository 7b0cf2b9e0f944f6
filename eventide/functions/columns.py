"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A record is named by where it sits in its topic; copies share the name.
RECORD_NAME = ["topic", "topic_partition", "record_offset"]
# Total order of events within a feed: event time, then position in the topic.
EVENT_ORDER = ["timestamp", "topic_partition", "record_offset"]

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ms: str | Column = "timestamp") -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    return F.timestamp_millis(col_of(ms))


def epoch_ms(ts: str | Column) -> Column:
    """A timestamp as epoch milliseconds, microseconds truncated."""
    return F.unix_millis(col_of(ts))


def is_finite(c: str | Column) -> Column:
    """True for a number that is not null, NaN or infinite (never null)."""
    x = col_of(c)
    return F.coalesce(
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False)
    )


def guarded_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0 (Java-style guard, no ANSI error)."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def order_key(*cols: str) -> Column:
    """A struct that sorts rows in the given column order."""
    return F.struct(*[F.col(c) for c in (cols or EVENT_ORDER)])


def floor_div(c: Column, n: int) -> Column:
    """Integer floor division, correct for negative values."""
    return F.floor(c / F.lit(n)).cast("bigint")
