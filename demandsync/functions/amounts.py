"""Quantity and money expressions. Amounts are exact decimals, and are strings only inside JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandsync.schemas import AMOUNT_TYPE

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def parse_amount(text: Column) -> Column:
    """Parse a signed number with a '.' decimal separator to four places; null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(AMOUNT_TYPE))


def format_amount(amount: Column) -> Column:
    """Format to two decimal places, rounding half away from zero, without thousands separators."""
    return amount.cast("decimal(18,2)").cast("string")


def zero_amount() -> Column:
    """Return a zero literal cast to `AMOUNT_TYPE`."""
    return F.lit(0).cast(AMOUNT_TYPE)


def coalesce_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def sum_where(condition: Column, column: Column | str) -> Column:
    """Sum a column over the rows that match the condition, returning 0 if there are none."""
    return coalesce_zero(F.sum(F.when(condition, coalesce_zero(column))))


def sum_positive(col_name: str) -> Column:
    """Sum a column's positive values, returning 0 if there are none."""
    return sum_where(F.col(col_name) > 0, col_name)
