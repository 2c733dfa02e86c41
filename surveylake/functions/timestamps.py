"""The timestamp rules of the load, and UTC calendar helpers.

The load accepts ``yyyy-MM-dd HH:mm:ss``, or the same with ``T`` in place of the space, either
optionally followed by ``Z`` or a ``+HH:MM`` / ``-HH:MM`` offset. Text without an offset is a
UTC time. Any other text, including text with surrounding white space or an impossible date,
becomes NULL and the row is kept.

The repair rule additionally accepts the month/day/year form ``M/d/yyyy H:mm`` (one- or
two-digit month, day and hour) as a UTC time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of timestamp text accepted by the load: ISO date, space or T, time, optional zone.
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?\z"
# Month/day/year hour:minute, as spreadsheet exports write it.
US_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"


def parse_load_timestamp(text: Column) -> Column:
    """The instant the load reads from ``text``, or NULL when the text does not follow the rule.

    The text is normalised to ``yyyy-MM-dd HH:mm:ss`` plus an explicit offset, so the result
    does not depend on the session time zone.
    """
    spaced = F.regexp_replace(text, "T", " ")
    zoned = F.when(F.length(spaced) == 19, F.concat(spaced, F.lit("Z"))).otherwise(spaced)
    parsed = F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(text.rlike(ISO_SHAPE), parsed)


def is_us_form(text: Column) -> Column:
    """True when ``text`` is a valid ``M/d/yyyy H:mm`` time (false for NULL)."""
    return F.coalesce(text.rlike(US_SHAPE) & parse_us_timestamp(text).isNotNull(), F.lit(False))


def parse_us_timestamp(text: Column) -> Column:
    """``M/d/yyyy H:mm`` read as a UTC time with zero seconds, NULL when not a valid time."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit("M/d/yyyy H:mm XXX"))
    return F.when(text.rlike(US_SHAPE), parsed)


def repair_timestamp(text: Column) -> Column:
    """The load's value when it has one, else the month/day/year reading, else NULL."""
    return F.coalesce(parse_load_timestamp(text), parse_us_timestamp(text))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (the session zone is UTC in every job)."""
    return F.to_date(ts)


def week_start(ts: Column) -> Column:
    """The Monday that starts the UTC week of an instant."""
    return F.to_date(F.date_trunc("week", ts))


def month_start(ts: Column) -> Column:
    """The first day of the UTC month of an instant."""
    return F.to_date(F.date_trunc("month", ts))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, fractional, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)
