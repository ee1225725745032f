"""Numeric parsing, clamping and range checks."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, NumericType

INT32_MIN = -2147483648
INT32_MAX = 2147483647

_NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def nan_to_null(value: Column, data_type: DataType) -> Column:
    """Replace NaN with null. Spark treats NaN as non-null and greater than any other number."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return F.nanvl(value, F.lit(None).cast(data_type))
    return value


def non_finite_to_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, returning null if invalid.

    A plain cast is too lenient: it accepts ``'81250f'``, ``'NaN'`` and hexadecimal floats.
    """
    return F.when(
        text.rlike(_NUMBER_PATTERN), non_finite_to_null(text.try_cast("double"))
    )


def to_number(value: Column, data_type: DataType) -> Column:
    """Convert a column of any type to numbers, returning null for non-numeric values."""
    if isinstance(data_type, NumericType):
        return nan_to_null(value, data_type)
    return parse_number(value.cast("string"))


def to_long(value: Column, data_type: DataType) -> Column:
    """Apply ``to_number``, round half away from zero and clamp to the 64-bit integer range."""
    if isinstance(data_type, IntegralType):
        return value.cast("long")
    return clamp(
        F.round(to_number(value, data_type)), -(2.0**63), 2.0**63
    ).try_cast("long")


def clamp(value: Column, low: float = INT32_MIN, high: float = INT32_MAX) -> Column:
    """Clamp values to ``[low, high]``. Unlike ``least(greatest(...))``, this preserves nulls."""
    return F.when(value > high, high).when(value < low, low).otherwise(value)


def is_out_of_range(value: Column, low: object, high: object) -> Column:
    """Return whether a value is outside the inclusive bounds. Null inputs return false."""
    return F.coalesce((value < low) | (value > high), F.lit(False))
