"""Helpers for exact decimal amounts, whose sums are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(28,6)"
TOTAL_TYPE = "decimal(38,6)"

# A bare cast also accepts control characters and non-ASCII digits, and stalls on huge exponents.
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})?\s*+\z"
# Numbers that round to zero but that the cast rejects because of their exponent.
_ZERO_PATTERN = r"\A\s*+[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d++|(?:\d++\.?\d*+|\.\d++)[eE]-0*+\d{5,})\s*+\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal string as ``AMOUNT_TYPE``, rounding half away from zero; null if invalid.

    Accepts a sign, an exponent and surrounding ASCII whitespace. Rejects ``NaN``, ``inf``,
    ``1,204.50`` and values that overflow ``AMOUNT_TYPE``.
    """
    return F.coalesce(
        F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(AMOUNT_TYPE)),
        F.when(text.rlike(_ZERO_PATTERN), F.lit(0).cast(AMOUNT_TYPE)),
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. All-null groups yield null."""
    return [F.sum(column).alias(column) for column in columns]


def format_amount(amount: Column) -> Column:
    """Format an amount as an exact decimal string without trailing fractional zeros."""
    return F.rtrim(
        F.rtrim(amount.cast(TOTAL_TYPE).cast("string"), F.lit("0")), F.lit(".")
    )
