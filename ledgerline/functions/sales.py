"""Order-line arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revenue(quantity: ColumnOrName = "quantityordered",
            price: ColumnOrName = "priceeach") -> Column:
    """Quantity times unit price as a double; null when either side is null."""
    return _col(quantity).cast("double") * _col(price).cast("double")


def order_day(ts: ColumnOrName = "orderdate") -> Column:
    """Calendar date of an order timestamp (time-zone free for timestamp_ntz)."""
    return F.to_date(_col(ts))
