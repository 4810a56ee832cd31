"""Processing outcomes for fetched files."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column
from pyspark.sql import functions as F


class Outcome:
    """Status values written to the run logs."""

    UPDATED = "updated"
    FETCH_FAILED = "fetch_failed"
    NOT_RELEASED = "not_released"
    MALFORMED = "malformed"
    BAD_NAME = "bad_name"
    UNREADABLE = "unreadable"
    NO_MARKER = "no_marker"
    BAD_COUNT = "bad_count"


def was_fetched() -> Column:
    """Return whether a fetch succeeded with a non-null body, valid or not."""
    return (F.col("http_status") == HTTPStatus.OK.value) & F.col("body").isNotNull()
