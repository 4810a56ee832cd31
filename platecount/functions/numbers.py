"""Column expressions for parsing published counts and computing sums and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

# Placeholder for zero in history files.
ZERO_MARK = "-"


def is_number(text: Column) -> Column:
    """Check whether the entire text is digits with an optional minus sign and fractional part."""
    return text.rlike(rf"^{NUMBER_PATTERN}\z")


def parse_number(text: Column) -> Column:
    """Parse the text as a double; null unless :func:`is_number` accepts it."""
    return F.when(is_number(text), text.try_cast("double"))


def parse_count(text: Column) -> Column:
    """Parse a validated history file cell as a double: a dash is 0 and an empty cell is null."""
    return F.when(text == ZERO_MARK, 0.0).when(text != "", text.try_cast("double"))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def percent(
    part: Column | str, total: Column | str, digits: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``; null if the total is 0.

    Scaling happens before the single division, so for integer counts equal ratios give equal
    doubles and rounding ties stay exact: 23 of 80 rounds to 28.8 at one decimal place.
    """
    if digits is None:
        # Adding zero normalizes -0.0 (zero divided by a negative total) to 0.0.
        return F.try_divide(_to_column(part) * 100, total) + 0.0
    return (
        F.round(F.try_divide(_to_column(part) * (100 * 10**digits), total)) / 10**digits
    )


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percent change from ``previous`` to ``current``; null if ``previous`` is 0."""
    return percent(_to_column(current) - _to_column(previous), previous)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
