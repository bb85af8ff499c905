"""Exact monetary arithmetic. Amounts are always decimals, so sums do not depend on partitioning."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartermill.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def row_total(*amounts: ColumnOrName) -> Column:
    """Sum amount columns row-wise. Return null if any amount is null, since the total is then unknown."""
    return reduce(add, map(as_column, amounts)).cast(TOTAL_TYPE)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum non-null amounts across rows, optionally filtered by ``where``. Return 0 if there are none."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(TOTAL_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def allocate_evenly(
    amount: ColumnOrName, position: ColumnOrName, num_shares: ColumnOrName
) -> Column:
    """Split an amount evenly and return the share at 1-based ``position``. Remainder cents go to the first shares."""
    amount = as_column(amount)
    num_shares = as_column(num_shares)
    cents = (F.abs(amount) * 100).cast("bigint")
    share = F.call_function("div", cents, num_shares) + (
        as_column(position) <= cents % num_shares
    ).cast("bigint")
    return (
        F.when(amount < 0, -share).otherwise(share).cast("decimal(20,0)") / 100
    ).cast(AMOUNT_TYPE)


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount as currency, e.g. ``R$ 1,234,567.50``."""
    return F.concat(F.lit("R$ "), F.format_number(amount, 2))
