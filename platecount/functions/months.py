"""Column expressions for calendar months, each represented by the date of its first day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platecount.defaults import SERIES_START

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

# Monthly workbooks are published under two filename formats: 2023-03.xlsx and CARS2023_3.xlsx.
_PERIOD_FILENAME_PATTERN = r"(?:^|/)([0-9]{4}-[0-9]{2})\.xlsx\z"
_PUBLISHER_FILENAME_PATTERN = r"(?:^|/)\p{L}+([0-9]{4})_([1-9]|1[0-2])\.xlsx\z"


def parse_year(text: Column) -> Column:
    """Parse a four-digit year as an integer; null for any other text."""
    return F.when(text.rlike(r"^[0-9]{4}\z"), text.try_cast("int"))


def parse_month_name(name: Column) -> Column:
    """Parse a full English month name to 1-12, ignoring case; null for any other text."""
    return F.nullif(
        F.find_in_set(F.lower(name), F.lit(",".join(MONTH_NAMES))), F.lit(0)
    )


def month_from_name(year: Column, name: Column) -> Column:
    """Parse a year and month name (``2023``, ``March``) to 2023-03-01; null if either is invalid."""
    return F.make_date(parse_year(year), parse_month_name(name), F.lit(1))


def month_from_period(period: Column) -> Column:
    """Parse a period such as ``2023-03`` to 2023-03-01; null for any other format."""
    return F.when(period.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"), period.try_cast("date"))


def release_period(path: Column) -> Column:
    """Extract the month from a workbook's filename; null if it contains none.

    The directory is ignored, because publishers store each release under the following month.
    """
    year, month = (
        F.regexp_extract(path, _PUBLISHER_FILENAME_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return F.coalesce(
        month_from_period(F.regexp_extract(path, _PERIOD_FILENAME_PATTERN, 1)),
        F.make_date(year, month, F.lit(1)),
    )


def shift_month(moment: Column, months: int) -> Column:
    """Truncate a date or timestamp to its month and add ``months``."""
    return F.add_months(F.trunc(moment.cast("date"), "month"), months)


def format_month(month: Column, in_words: bool = False) -> Column:
    """Format a month as ``2023-03``, or as ``Mar 2023`` if ``in_words`` is set."""
    return F.date_format(month, "MMM yyyy" if in_words else "yyyy-MM")


def latest_expected_month(as_of: Column) -> Column:
    """Return the month before ``as_of``, the latest that can have been published by then."""
    return shift_month(as_of, -1)


def is_released(month: Column, as_of: Column) -> Column:
    """Check whether ``month`` had ended by ``as_of``, so that its figures can be final."""
    return month <= latest_expected_month(as_of)


def is_fresh(latest_month: Column, as_of: Column) -> Column:
    """Check whether ``latest_month`` is the expected month; false if older, newer or null."""
    return latest_month.eqNullSafe(latest_expected_month(as_of))


def month_index(moment: Column | str) -> Column:
    """Return the zero-based offset in calendar months from ``SERIES_START``."""
    return (
        (F.year(moment) - SERIES_START.year) * 12 + F.month(moment) - SERIES_START.month
    )


def month_at(index: Column | str) -> Column:
    """Convert an index back to its month; the inverse of :func:`month_index`."""
    return F.add_months(F.lit(SERIES_START), index)


def month_bit(month: Column | str) -> Column:
    """Return a bitmask with the bit for the month of the year set.

    ``bit_count(bit_or(...))`` counts a year's distinct months without a distinct aggregate.
    """
    return F.call_function("shiftleft", F.lit(1), F.month(month))
