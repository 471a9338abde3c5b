"""Column expressions for parsing, rounding and bucketing numbers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Quantifiers are possessive, so that a very long run of digits is rejected in linear time.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"

# Wide enough for the product of two row counts, which overflows a bigint at about three billion rows.
LARGE_INTEGER_TYPE = "decimal(32,0)"

# Adding this to the base-2 logarithm of any positive double gives a positive number.
_EXPONENT_OFFSET = 1075


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    number = value.cast("double")
    return F.when(F.abs(number) < math.inf, number)


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal string as a double; null if it is invalid or non-finite.

    A plain cast is too lenient: it parses ``41d`` as 41 and accepts ``inf`` and ``NaN``.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def as_number(df: DataFrame, column: str) -> Column:
    """Convert a string, boolean or numeric column of ``df`` to finite doubles or null."""
    is_string = isinstance(df.schema[column].dataType, StringType)
    return parse_decimal(F.col(column)) if is_string else finite_or_null(F.col(column))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Perform exact integer division, avoiding the implicit cast to double of ``/``."""
    return F.call_function("div", numerator, denominator)


def rounded_fraction(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the ratio of two counts, rounded half up without floating-point error; null for n/0."""
    scale = 10**digits
    dividend = numerator.cast(LARGE_INTEGER_TYPE)
    divisor = denominator.cast(LARGE_INTEGER_TYPE)
    return F.when(
        divisor > 0,
        integer_divide(dividend * (2 * scale) + divisor, divisor * 2) / scale,
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, 0 if the denominator is zero, or null if it is null."""
    return F.when(denominator == 0, 0.0).otherwise(numerator / denominator)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def log_scale_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Return a bucket ID that is non-decreasing in ``value``, for range partitioning.

    Buckets have equal width on a log scale, so the data's range need not be known and
    outliers do not force the remaining values into a single bucket.
    """
    signed_log = F.signum(value) * (F.log2(F.abs(value)) + _EXPONENT_OFFSET)
    return F.floor(F.coalesce(signed_log, F.lit(0.0)) * buckets_per_doubling)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-square upper-tail probability (p-value), or 1 for zero degrees of freedom.

    Spark SQL has no incomplete gamma function, so this calls the Commons Math one bundled with Spark.
    """
    gamma_class = F.lit("org.apache.commons.math3.special.Gamma")
    p_value = F.reflect(
        gamma_class, F.lit("regularizedGammaQ"), dof / 2.0, statistic / 2.0
    )
    return F.when(dof > 0, p_value.cast("double")).otherwise(1.0)
