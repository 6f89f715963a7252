"""Numeric expressions that never fail on any input, with or without ANSI mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlake.functions.columns import named
from marketlake.functions.text import SPACE
from marketlake.schemas import METRIC_DECIMAL

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = rf"\A{_DECIMAL_PATTERN}\z"
_ANY_NUMBER_PATTERN = (
    rf"\A{SPACE}*+({_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]++)?){SPACE}*+\z"
)


def to_measure(text: Column) -> Column:
    """Parse a numeric string as an exact ``decimal(28,10)``, rounding half away from zero.

    Surrounding whitespace, a sign and an exponent are allowed. Anything else becomes null, as do NaN, infinite
    values and magnitudes of 1e18 or more.
    """
    number = F.regexp_extract(text, _ANY_NUMBER_PATTERN, 1)
    # Check the magnitude as a double first, since a decimal cast would expand an extreme exponent digit by digit.
    magnitude = F.abs(number.cast("double"))
    bounded_decimal = F.when(magnitude < 1e-11, F.lit(0).cast(METRIC_DECIMAL)).when(
        magnitude < 1e19, number.try_cast(METRIC_DECIMAL)
    )
    return F.when(
        text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(METRIC_DECIMAL)
    ).when(text.rlike(_ANY_NUMBER_PATTERN), bounded_decimal)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values in a floating-point column with null."""
    return F.when(F.abs(number) < float("inf"), number)


def nan_to_null(number: Column) -> Column:
    """Replace NaN in a floating-point column with null."""
    return F.when(~F.isnan(number), number)


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Use this as the last step of a report, after all comparisons."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: named(name).cast("double") for name in decimal_columns}
    )
