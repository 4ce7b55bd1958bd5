"""Arithmetic on the spend and impression ranges reported by the archive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last digits of a floating-point sum depend on the order of addition.
STABLE_DECIMALS = 6

EXACT_TOTAL = "decimal(38,0)"


def fill_bounds(lower: Column | str, upper: Column | str) -> tuple[Column, Column]:
    """Return both bounds of a range, filling a null bound with the other one."""
    return F.coalesce(lower, upper), F.coalesce(upper, lower)


def midpoint(lower: Column, upper: Column) -> Column:
    """Return the midpoint of a range as a double, or null if either bound is null."""
    return (lower.cast("double") + upper) / 2


def best_estimate(metric: str) -> Column:
    """Average the non-null bounds of ``"spend"`` or ``"impressions"``; null if both are null."""
    return midpoint(*fill_bounds(f"{metric}_lower", f"{metric}_upper"))


def to_base_currency(amount: Column, rate: Column) -> Column:
    """Convert an amount at a rate quoted in foreign units per unit of the base currency."""
    return amount / rate


def prorate(amount: Column, days: Column) -> Column:
    """Return the daily amount when ``amount`` is spread evenly over ``days``."""
    return amount / days


def apportion(amount: Column, share: Column) -> Column:
    """Allocate an amount to an audience segment by its share. Shares are not normalized."""
    return amount * share


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def exact_sum(col_name: str) -> Column:
    """Sum a bigint column as a decimal to avoid overflow."""
    return F.sum(F.col(col_name).cast(EXACT_TOTAL))


def as_bigint(total: Column) -> Column:
    """Cast a total to bigint, clamping out-of-range values and preserving nulls."""
    nearest_bound = F.when(total > 0, 2**63 - 1).when(total < 0, -(2**63))
    return F.coalesce(total.try_cast("bigint"), nearest_bound)


def bounded_sum(col_name: str) -> Column:
    """Sum a bigint column, clamping with :func:`as_bigint` so that overflow cannot fail a job."""
    return as_bigint(exact_sum(col_name))


def stable(total: Column | str) -> Column:
    """Round a floating-point total so that comparisons do not depend on partitioning."""
    return F.round(total, STABLE_DECIMALS)
