"""Published text forms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000


def _int_div(value: Column, divisor: int) -> Column:
    # Exact integer division, also above 2**53 where a double would round.
    return F.floor(value.cast("decimal(38,0)") / F.lit(divisor)).cast("long")


def listening_time_text(ms: Column) -> Column:
    """Milliseconds as unpadded ``'<hours>h <minutes>m'``; hours do not wrap at 24."""
    hours = _int_div(ms, MS_PER_HOUR)
    minutes = _int_div(F.pmod(ms, F.lit(MS_PER_HOUR)), MS_PER_MINUTE)
    return F.format_string("%dh %dm", hours, minutes)
