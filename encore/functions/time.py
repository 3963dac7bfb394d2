"""Time columns. The session zone must be UTC (see ``encore.session.use_utc``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time with optional seconds and fraction, and Z or a numeric offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_played_at(text: Column) -> Column:
    """ISO text to a UTC instant truncated to milliseconds; null when it does not parse."""
    with_seconds = F.regexp_replace(text, r"^(.{10}T\d{2}:\d{2})(?=[Z+-])", "$1:00")
    parsed = F.when(text.rlike(ISO_INSTANT), with_seconds.try_cast("timestamp"))
    return F.date_trunc("millisecond", parsed)


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC."""
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def iso_week_label(ts: Column) -> Column:
    """ISO week as ``YYYY-Www`` with the week-numbering year (2024-12-30 is 2025-W01)."""
    return F.format_string("%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), ts), F.weekofyear(ts))
