"""Exact decimal arithmetic, with no conversion to floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, floor, lit, signum, try_divide

_MAX_PRECISION = 38


def divide_half_even(
    numerator: Column, denominator: Column, scale: int, precision: int
) -> Column:
    """Return the exact quotient, rounded half to even, as a ``decimal(precision, scale)``.

    The result is null if an operand is null, the denominator is 0 or the quotient overflows.

    Spark rounds a decimal quotient before ``bround`` is applied, and this double rounding can turn
    a near tie into a tie. To avoid that, the quotient is computed with one extra decimal place and
    multiplied by the denominator. Comparing the product with the numerator shows which side of the
    tie the exact value is on. The product is exact as long as ``precision`` and the denominator's
    precision add up to at most 36.
    """
    approx = try_divide(numerator, denominator).try_cast(
        f"decimal({precision + 1},{scale + 1})"
    )
    abs_numerator = F.abs(numerator)
    abs_product = F.abs(approx * denominator)
    residual_sign = (abs_numerator > abs_product).cast("tinyint") - (
        abs_numerator < abs_product
    ).cast("tinyint")
    correction = (
        residual_sign
        * signum(approx).cast("tinyint")
        * lit(Decimal(10) ** -(scale + 2))
    )
    return bround(approx + correction, scale).try_cast(f"decimal({precision},{scale})")


def value_at_line_price(quantity: Column | str) -> Column:
    """Compute ``quantity * po_value_usd / ordered_qty``, rounded to cents.

    The unit price is not computed separately, as rounding it would shift large amounts by cents.
    """
    quantity = col(quantity) if isinstance(quantity, str) else quantity
    return divide_half_even(quantity * col("po_value_usd"), col("ordered_qty"), 2, 18)


def percentage(count: Column, total_count: Column, scale: int) -> Column:
    """Return ``count`` as a percentage of ``total_count``; null if ``total_count`` is 0."""
    dtype = "decimal(19,0)"
    return divide_half_even(
        count.cast(dtype) * 100, total_count.cast(dtype), scale, scale + 3
    )


def round_half_ceiling(amount: Column) -> Column:
    """Round to cents, with ties towards positive infinity: -0.125 becomes -0.12."""
    return floor(amount + lit(Decimal("0.005")), 2).cast("decimal(18,2)")


def total(values: Column | str, scale: int = 2) -> Column:
    """Sum the non-null values as a ``decimal(38, scale)``, returning 0 if there are none."""
    return coalesce_to_zero(F.sum(values), scale)


def coalesce_to_zero(amount: Column | str, scale: int = 2) -> Column:
    """Replace null with 0 and cast to ``decimal(38, scale)``."""
    return coalesce(amount, lit(0)).cast(f"decimal({_MAX_PRECISION},{scale})")
