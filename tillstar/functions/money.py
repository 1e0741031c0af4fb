"""Exact money arithmetic. Amounts stay decimal; only ratios become doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
TOTAL = "decimal(38,2)"


def line_amount(price_col: str = "unit_price") -> Column:
    """Multiply quantity by price in a type wide enough not to overflow; null if either is null."""
    return F.col("quantity") * F.col(price_col)


def checked_cast_to_money(amount: Column) -> Column:
    """Cast an amount to the stored money type, raising on overflow even without ANSI mode."""
    cast_amount = amount.try_cast(MONEY)
    error_message = F.concat(amount.cast("string"), F.lit(f" does not fit {MONEY}"))
    return F.when(
        amount.isNotNull(), F.coalesce(cast_amount, F.raise_error(error_message))
    )


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if all of them are null."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, treating nulls as 0."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` / `denominator` as a double, or null if `denominator` is 0."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
