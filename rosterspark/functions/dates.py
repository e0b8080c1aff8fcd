"""Date expressions for months, days of the month and the weekly service calendar."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    date_add,
    element_at,
    last_day,
    lit,
    lpad,
    make_date,
    month,
    nullifzero,
    sequence,
    trunc,
    weekday,
    when,
)

from rosterspark.functions.text import lower_case
from rosterspark.model import FIRST_YEAR, LAST_YEAR, MONTH_NAMES, SUNDAY, THURSDAY


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (F.year(end) - F.year(start)) * 12 + month(end) - month(start)


def month_number(name: Column) -> Column:
    """Map a case-insensitive month name to 1-12. Other values, even padded names, return null."""
    return nullifzero(array_position(lit(list(MONTH_NAMES)), lower_case(name))).cast(
        "int"
    )


def month_name(date: Column | str) -> Column:
    """Return the capitalised name of a date's month."""
    return element_at(lit([name.capitalize() for name in MONTH_NAMES]), month(date))


def is_plausible_year(year: Column) -> Column:
    return year.between(FIRST_YEAR, LAST_YEAR)


def parse_period(name: Column, year: Column) -> Column:
    """Parse a month name and year into the month's first day, or null if either is invalid."""
    return when(is_plausible_year(year), make_date(year, month_number(name), lit(1)))


def parse_day_in_month(period: Column | str, raw_day: Column) -> Column:
    """Parse one or two ASCII digits into a date in ``period``'s month, or null if invalid."""
    day = when(raw_day.rlike(r"\A[0-9]{1,2}\z"), raw_day.try_cast("int"))
    return when(
        day.between(1, F.day(last_day(period))), date_add(month_start(period), day - 1)
    )


def format_day_of_month(date: Column | str) -> Column:
    """Format the day of the month as a zero-padded, two-digit string."""
    return lpad(F.day(date).cast("string"), 2, "0")


def is_sunday(date: Column | str) -> Column:
    return weekday(date) == SUNDAY.weekday


def day_type_for(date: Column | str) -> Column:
    """Return the expected day type for a service on the given date."""
    return when(is_sunday(date), SUNDAY.key).otherwise(THURSDAY.key)


def service_dates(period: Column | str) -> Column:
    """Return every Thursday and Sunday in ``period``'s month, in ascending order."""
    dates = sequence(month_start(period), last_day(period))
    return F.filter(
        dates, lambda date: weekday(date).isin(THURSDAY.weekday, SUNDAY.weekday)
    )
