"""Money arithmetic kept in decimals, rounded half away from zero.

Doubles would round 0.23 / 1.60 * 100 to 14.37; decimal division gives the
exact 14.375 and rounds it to 14.38.  Spark's decimal division keeps at least
13 fraction digits for these operand sizes, which is enough that rounding the
quotient to 2 places never differs from rounding the exact rational.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martwright.functions._cols import col

# Tip percentages of decimal(10,2) amounts have at most 12 integer digits.
PERCENT_TYPE = DecimalType(17, 2)


def tip_percentage(tip: "Column | str", fare: "Column | str") -> Column:
    """``tip * 100 / fare`` rounded to 2 places, as double; NULL on a zero or NULL fare."""
    return F.round(F.try_divide(col(tip) * F.lit(100), col(fare)), 2).cast("double")


def order_value(price: "Column | str", freight: "Column | str") -> Column:
    """Item price plus freight; NULL if either is NULL."""
    return col(price) + col(freight)


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Exact ``numerator / denominator`` rounded half away from zero, as double.

    Integral numerators are widened to decimals first so the division is exact
    rather than floating point.  A zero denominator gives NULL.
    """
    return F.round(F.try_divide(numerator, denominator), scale).cast("double")


def exact_mean(c: "Column | str", scale: int = 2, as_decimal: DecimalType | None = None) -> Column:
    """Aggregate: mean of the non-NULL values, computed exactly and rounded.

    ``round(avg(x), 2)`` would round twice, because Spark's ``avg`` of a
    decimal already rounds to scale + 4.  Summing and dividing once avoids it.
    Pass ``as_decimal`` to bring doubles or integers to an exact decimal first.
    """
    c = col(c)
    if as_decimal is not None:
        c = c.cast(as_decimal)
    return rounded_ratio(F.sum(c), F.count(c), scale)
