"""Convert JSON value text to typed values. Failed conversions return null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# Spark's built-in casts also accept 'NaN', '1f' and hexadecimal, which are not valid amounts.
_DECIMAL_NUMBER = r"^ *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *\z"
_WHOLE_PART = r"^ *([+-]?\d++)(?:\.\d*+)? *\z"


def to_float(text: Column, dtype: str = "float") -> Column:
    """Parse a decimal number as `float` or `double`, returning null on overflow."""
    number = text.try_cast(dtype)
    return F.when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < math.inf), number)


def to_int(text: Column, dtype: str = "int") -> Column:
    """Parse a number with no exponent as `int` or `bigint`, truncating the fractional part."""
    return F.regexp_extract(text, _WHOLE_PART, 1).try_cast(dtype)


def to_money(text: Column) -> Column:
    """Parse a decimal number exactly and round it to cents, with ties rounded away from zero."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast(MONEY))


def convert(text: Column, dtype: str) -> Column:
    """Convert text to `dtype`, which is either `money` or a Spark type name."""
    if dtype == "string":
        return text
    if dtype in ("float", "double"):
        return to_float(text, dtype)
    if dtype in ("int", "bigint"):
        return to_int(text, dtype)
    if dtype == "money":
        return to_money(text)
    return text.try_cast(dtype)
