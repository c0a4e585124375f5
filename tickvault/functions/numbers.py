"""Numeric parsing, conversion and comparison expressions.

The ``*_sql`` functions return SQL strings. They are applied to every field of a quote, and parsing one expression
per field is much faster than making hundreds of Column API calls in every micro-batch.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide, when
from pyspark.sql.types import DecimalType

# Numeric string patterns. Leading and trailing spaces are allowed.
DECIMAL_PATTERN = r" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *"
INTEGER_PATTERN = r" *[+-]?\d+ *"

# Before Java 19, a double with more integer digits than this may gain spurious digits when formatted or cast.
_MAX_SAFE_INTEGER_DIGITS = 16


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double. Return null for words such as ``NaN`` and for thousands separators."""
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))


def percent_change(value: Column, base: Column) -> Column:
    return 100 * (value.cast("double") / base - 1)


def exact_mean(value: Column) -> Column:
    """Return the mean of a decimal column as a double. The sum is exact, so the result is independent of row order."""
    return try_divide(F.sum(value).cast("double"), count(value))


def to_decimal_sql(expr: str, target_type: DecimalType) -> str:
    """Build SQL that casts a double to ``target_type``, returning null on overflow.

    The double's shortest decimal representation is rounded half away from zero.
    """
    direct_cast = f"try_cast({expr} AS {target_type.simpleString()})"
    integer_digits = target_type.precision - target_type.scale
    if integer_digits <= _MAX_SAFE_INTEGER_DIGITS:
        return direct_cast

    # A double this large is an integer. Its shortest representation is the coarsest rounding that round-trips.
    exact = f"cast(bigint({expr} / {2**32}) AS decimal(19)) * {2**32} + bigint({expr} % {2**32})"
    candidates = ", ".join(
        f"bround(exact, {scale})"
        for scale in range(sys.float_info.dig - integer_digits, 1)
    )
    shortest = f"transform(array({exact}), exact -> filter(array({candidates}), form -> double(form) = {expr}))[0][0]"
    is_large = f"abs({expr}) >= 1e{_MAX_SAFE_INTEGER_DIGITS} AND abs({expr}) < 1e{integer_digits}"
    return f"if({is_large}, try_cast({shortest} AS {target_type.simpleString()}), {direct_cast})"
