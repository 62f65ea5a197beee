"""Arithmetic on TIMESTAMP_NTZ values that never passes through a time zone.

Spark's timestamp difference functions convert their arguments to session-zone instants,
which shifts wall-clock values across daylight-saving changes. Detection times carry no
zone, so differences are computed from the calendar date and time of day directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to the wall-clock value `ts` (TIMESTAMP_NTZ)."""
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    minutes = F.hour(ts).cast("bigint") * 60 + F.minute(ts).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), ts)
    return days * MICROS_PER_DAY + minutes * 60 * MICROS_PER_SECOND + (seconds * MICROS_PER_SECOND).cast("bigint")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 to `ts`, rounded down."""
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from `start` to `end`, rounded down."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal holding the wall-clock value of a naive `datetime`.

    Built from its ISO text, so neither the Python process zone nor the session zone can
    shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """`ts` truncated to the hour, from its calendar parts (date_trunc would pass through the
    session zone and move values inside a daylight-saving gap)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
