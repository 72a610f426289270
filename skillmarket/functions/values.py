"""Parse raw source values into typed columns. Invalid input returns null regardless of ANSI mode or time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    nanvl,
    substring,
    unix_seconds,
    when,
)

from skillmarket.defaults import COUNTRY_LOCATIONS, UNKNOWN
from skillmarket.schemas import MONEY

_SECONDS_PER_DAY = 86_400


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null."""
    return nanvl(col_name, lit(None).cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``52000.0``. Return null for input like ``ab 50k``, ``45.000,00`` or ``NaN``."""
    return when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def parse_numeric_flag(col_name: str) -> Column:
    """Parse a numeric string as a boolean: true if non-zero, false if zero, null if not a number."""
    return parse_decimal(col(col_name)) != 0


def round_to_cents(amount_col: str) -> Column:
    """Round an amount half up to two decimal places. Return null for NaN or more than 16 integer digits."""
    return col(amount_col).try_cast(MONEY)


def parse_posting_date(created_col: str = "created") -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, returning null if invalid.

    The time and UTC offset are ignored, since casting through a timestamp could shift the posting to another day.
    """
    date_str = substring(created_col, 1, 10)
    return when(
        date_str.rlike("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), date_str.try_cast("date")
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def is_city(exclude: Sequence[str] = COUNTRY_LOCATIONS) -> Column:
    """Whether ``location`` names a place below country level. ``Berlin, Deutschland`` does."""
    return col("location").isNotNull() & ~col("location").isin(*exclude)


def is_unknown_category() -> Column:
    """Check whether ``category`` is null or the ``UNKNOWN`` placeholder."""
    return coalesce("category", lit(UNKNOWN)) == UNKNOWN
