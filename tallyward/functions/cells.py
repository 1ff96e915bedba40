"""Lenient parsing of sheet cells. Unparseable values become null instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.conventions import MONEY
from tallyward.functions.text import trim_text

DAY_FIRST = "dd-MM-yyyy"

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_MONTH_FIRST_DATE = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"
_DAY_FIRST_DATE = r"\A(\d\d?)[-/.](\d\d?)[-/.](?!0000)(\d{4})\z"
_PLAIN_DIGITS = r"\A\d{1,15}\z"
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_AMOUNT_LIMIT = 1e15


def parse_date(
    cell: Column | str, other_formats: Sequence[str] = (), day_first: bool = False
) -> Column:
    """Parse ``yyyy-MM-dd``, with optional ``HH:mm:ss``, or ``month/day/year`` as a date.

    With ``day_first`` the latter is day, month and year, separated by slashes, dashes or dots.
    These formats are independent of the session time zone and parser policy. ``other_formats`` are
    Spark datetime patterns to try as fallbacks.
    """
    text = trim_text(cell)
    year_last_regex = _DAY_FIRST_DATE if day_first else _MONTH_FIRST_DATE
    reordered = F.regexp_replace(
        text, year_last_regex, "$3-$2-$1" if day_first else "$3-$1-$2"
    )
    iso_text = F.when(text.rlike(_ISO_DATE), F.substring(text, 1, 10)).when(
        text.rlike(year_last_regex), reordered
    )
    fallbacks = (F.try_to_date(text, pattern) for pattern in other_formats)
    return F.coalesce(iso_text.try_cast("date"), *fallbacks)


def format_date(date: Column | str, null_as: str | None = None) -> Column:
    """Format a date as ``dd-MM-yyyy``, the format the clinics use."""
    text = F.date_format(date, DAY_FIRST)
    return text if null_as is None else F.coalesce(text, F.lit(null_as))


def to_amount(cell: Column | str) -> Column:
    """Parse a plain decimal number below 10^15 as an amount, rounding half away from zero.

    Currency symbols and thousands separators are not supported: ``150.000`` parses as 150.
    """
    text = trim_text(cell)
    magnitude = F.abs(text.try_cast("double"))
    # Amounts just below 10^15 round up to it as doubles, so detect them by their leading nine.
    just_below_limit = (magnitude == _AMOUNT_LIMIT) & text.rlike(r"\A[+-]?[0.]*9")
    # Zero out tiny values first so exponents such as 1e-999999999 never reach decimal arithmetic.
    numeric_text = (
        F.when(text.rlike(_PLAIN_DIGITS), text)
        .when(~text.rlike(_NUMBER), None)
        .when(magnitude < 0.001, "0")
        .when((magnitude < _AMOUNT_LIMIT) | just_below_limit, text)
    )
    return numeric_text.try_cast(MONEY)


def is_fractional(amount: Column) -> Column:
    """Return whether an amount has a fractional part."""
    return amount != F.floor(amount)


def to_whole_amount(amount: Column, strict: bool = False) -> Column:
    """Truncate an amount toward zero to whole rupiah; with ``strict``, raise on cents instead."""
    truncated = amount.cast("bigint").cast(MONEY)
    if not strict:
        return truncated
    error_message = F.concat(
        F.lit("Expected a whole amount but found "), amount.cast("string")
    )
    return F.when(is_fractional(amount), F.raise_error(error_message)).otherwise(
        truncated
    )


def cells_at(positions: Sequence[int]) -> Column:
    """Select the given positions from ``cells``, with null for any that are out of bounds."""
    return F.expr(
        f"array({', '.join(f'get(cells, {position})' for position in positions)})"
    )


def row_total(cells: Column | str) -> Column:
    """Sum an array of cells as amounts. Blank and unparseable cells count as zero."""
    return F.aggregate(
        F.array_compact(cells),
        F.lit(0).cast(MONEY),
        lambda acc, cell: F.coalesce((acc + to_amount(cell)).cast(MONEY), acc),
    )
