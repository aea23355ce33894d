"""Money arithmetic as native column expressions.

Prices and ratings carry at most a few decimals, so a mean is computed in
fixed point: each value is scaled to an integer number of units, the units are
summed as a long and the sum is divided once by ``scale * count``.  Both
operands are exact, so the double division returns the exact mean rounded
once; groups with equal value multisets get bit-equal means regardless of
partitioning or input order, and the sign of a difference of two means can be
decided exactly on the integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point scale for prices and ratings: four decimals.
MEAN_SCALE = 10000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """True when the double is neither NaN nor infinite (NULL stays NULL)."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def scaled_units(c, scale: int = MEAN_SCALE) -> Column:
    """The value in integer units of ``1/scale``; NULL for NULL or non-finite values."""
    c = _col(c)
    return F.when(finite(c), F.round(c * F.lit(float(scale))).cast("long"))


def mean_from_units(units, count, scale: int = MEAN_SCALE) -> Column:
    """Exact mean from a unit sum and a value count; NULL when the count is 0."""
    return F.try_divide(_col(units).cast("double"), _col(count).cast("double") * F.lit(float(scale)))


def exact_mean_parts(c, prefix: str, scale: int = MEAN_SCALE) -> list[Column]:
    """Aggregate expressions for a mergeable exact mean: unit sum and count."""
    units = scaled_units(c, scale)
    return [
        F.sum(units).alias(f"{prefix}_units"),
        F.count(units).alias(f"{prefix}_count"),
    ]


def exact_mean(c, scale: int = MEAN_SCALE) -> Column:
    """Aggregate expression: exact mean of the non-NULL values, rounded once to a double."""
    units = scaled_units(c, scale)
    return mean_from_units(F.sum(units), F.count(units), scale)


def compare_means(units_a, count_a, units_b, count_b) -> Column:
    """Exact sign of mean_a - mean_b from unit sums and counts.

    Cross-multiplies in 38-digit decimals, so the answer does not depend on
    how the two means round to doubles.  NULL when either mean is undefined.
    """
    wide = "decimal(19,0)"
    left = _col(units_a).cast(wide) * _col(count_b).cast(wide)
    right = _col(units_b).cast(wide) * _col(count_a).cast(wide)
    defined = (_col(count_a) > 0) & (_col(count_b) > 0)
    return F.when(defined, F.signum(left - right).cast("int"))


def round_half_away(c, digits: int = 2) -> Column:
    """SQL rounding: half away from zero, computed as ``round(x * 10^d) / 10^d``."""
    factor = float(10**digits)
    return F.round(_col(c) * F.lit(factor), 0) / F.lit(factor)


def round_half_even(c, digits: int = 2) -> Column:
    """Banker's rounding as in a dataframe display: ``rint(x * 10^d) / 10^d``."""
    factor = float(10**digits)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def discount_pct(price="price", base_price="base_price") -> Column:
    """Percentage below list price, two decimals, half away from zero.

    Negative above list price; NULL when either input is NULL or the list
    price is 0.
    """
    p, b = _col(price), _col(base_price)
    ratio = F.try_divide(b - p, F.nullif(b, F.lit(0.0)))
    return round_half_away(ratio * F.lit(100.0), 2)
