"""Deviation readings as exact ``DECIMAL(10,5)`` values.

A reading is valid when its stripped text is a plain decimal number: optional
sign, digits with an optional point (or a point then digits) and an optional
exponent. It is rounded half away from zero to five places; a rounded magnitude
of 100000 or more does not fit and counts as an overflow. NaN, infinity, digit
separators, decimal commas, other dashes and the empty string are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gagetrail.schemas import READING_TYPE

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def reading_value(stripped: Column) -> Column:
    """The reading as DECIMAL(10,5), or null when empty, invalid or overflowing."""
    return F.when(stripped.rlike(PLAIN_DECIMAL), stripped.try_cast(READING_TYPE))


def reading_error(stripped: Column, value: Column | None = None) -> Column:
    """'not_numeric', 'overflow' or null for a stripped reading text; ``value`` is its ``reading_value`` if known."""
    value = reading_value(stripped) if value is None else value
    return (
        F.when(stripped.isNull() | value.isNotNull(), F.lit(None).cast("string"))
        .when(stripped.rlike(PLAIN_DECIMAL), F.lit("overflow"))
        .otherwise(F.lit("not_numeric"))
    )
