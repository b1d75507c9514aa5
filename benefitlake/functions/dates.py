"""Calendar rules shared by the jobs, as built-in column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A contribution period is valid only as four digits, a hyphen and a month 01-12.
PERIOD_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def lit_date(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def lit_instant(value: dt.datetime) -> Column:
    """An instant literal; naive datetimes are read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def years_between_boundaries(birth: Column, as_of: Column) -> Column:
    """Calendar-year boundaries crossed: born 2000-12-31, as of 2001-01-01 gives 1."""
    return F.year(as_of) - F.year(birth)


def is_valid_period(period: Column) -> Column:
    return (F.length(period) == 7) & period.rlike(PERIOD_PATTERN)


def period_start(period: Column) -> Column:
    """First day of a ``YYYY-MM`` period, NULL for a malformed or NULL period."""
    return F.when(
        is_valid_period(period),
        F.make_date(F.substring(period, 1, 4).try_cast("int"), F.substring(period, 6, 2).try_cast("int"), F.lit(1)),
    )


def due_date(start: Column, grace_days: int) -> Column:
    """Payment is due ``grace_days`` days after the first of the following month."""
    return F.date_add(F.add_months(start, 1), grace_days)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(ts: Column) -> Column:
    """Midnight UTC of the day of an instant, as an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY))


def unit_boundaries(start: Column, end: Column, unit: str) -> Column:
    """Whole second or minute boundaries crossed from ``start`` to ``end``.

    0.9 s to 1.1 s crosses one second boundary, although only 0.2 s pass.
    """
    size = {"second": 1_000_000, "minute": 60_000_000}[unit]
    return (F.floor(F.unix_micros(end) / F.lit(size)) - F.floor(F.unix_micros(start) / F.lit(size))).cast("bigint")


def shift_instant(ts: Column, unit: str, amount: int) -> Column:
    """``ts`` moved by ``amount`` days, hours or minutes."""
    micros = {"day": MICROS_PER_DAY, "hour": 3_600_000_000, "minute": 60_000_000}[unit] * amount
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))


def before(ts: Column, span: dt.timedelta) -> Column:
    """``ts`` moved back by ``span`` (days, hours, minutes or any mix)."""
    micros = span.days * MICROS_PER_DAY + span.seconds * 1_000_000 + span.microseconds
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(micros))
