"""Numeric parsing helpers, and statistics that return null when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    covar_pop,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)

AVERAGE_DECIMALS = 2
CORRELATION_DECIMALS = 4


def parse_decimal(text: Column) -> Column:
    """Parse text such as ``-1`` or ``2.0`` as a double; null for 'NaN', '1,204', '1e3', etc."""
    return when(text.rlike(r"\A-?\d+(\.\d+)?\z"), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as an int; return null for anything else."""
    return when(text.rlike(r"\A-?\d+\z"), text.try_cast("int"))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def to_finite_double(value: Column) -> Column:
    """Cast a value to double; return null if the cast fails or the result is not finite."""
    number = value.try_cast("double")
    return when(is_finite(number), number)


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Round ``total / count`` to two decimals, half away from zero; null if there are no values."""
    return F.round(try_divide(total, count), AVERAGE_DECIMALS)


def is_non_constant(value: Column) -> Column:
    """Check whether a group has more than one distinct value.

    Merging floating-point moments can give a constant column a tiny nonzero variance, so testing
    for zero variance is unreliable. Comparing the min and max avoids this.
    """
    return F.min(value) < F.max(value)


def sample_variance(value: Column) -> Column:
    """Compute a group's sample variance, returning exactly 0 for constant values."""
    return when(is_non_constant(value), var_samp(value)).otherwise(0.0)


def correlation(x: Column, y: Column) -> Column:
    """Compute a group's Pearson correlation over rows where both values are non-null.

    Returns null instead of raising an error if either column is constant.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        is_non_constant(x) & is_non_constant(y),
        try_divide(covar_pop(x, y), stddev_product),
    )


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero. Exact even for counts beyond double precision."""
    return call_function("div", dividend, divisor)
