"""Null handling, safe arithmetic and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    log1p,
    nanvl,
    replace,
    signum,
    when,
)

_BANDS_PER_E_FOLD = 2**14


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark includes NaN in aggregates and sorts it highest."""
    return nanvl(value, lit(None).cast("double"))


def positive(value: Column) -> Column:
    """Return the value if positive, otherwise null. Guards against division by zero."""
    return when(value > 0, value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for groups with no non-null values."""
    return coalesce(F.sum(value), lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def magnitude_band(value: Column) -> Column:
    """Map a value to a narrow, order-preserving log-scale bucket.

    Allows a sort to be range-partitioned without first sampling the data.
    """
    return floor(signum(value) * log1p(F.abs(value.cast("double"))) * _BANDS_PER_E_FOLD)


def one_decimal(value: Column) -> Column:
    """Format to one decimal place, rounding the exact binary value half to even.

    Null is formatted as 'NaN'. ``format_string`` and ``bround`` round the shortest decimal
    representation instead, so they turn 0.35, which is stored as 0.34999..., into 0.4.
    """
    text = call_function("format_number", nan_to_null(value), lit("0.0"))
    return coalesce(replace(text, lit("∞"), lit("inf")), lit("NaN"))
