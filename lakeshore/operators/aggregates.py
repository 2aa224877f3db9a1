"""Invoice measures with exact money arithmetic.

Line value = Quantity x UnitPrice, computed in DECIMAL (the price's shortest decimal text is
exact at scale 4), summed exactly and rounded once, half up, to 2 places.

Distinct invoices are counted by aggregating in two levels: first per (keys, invoice), which
collapses invoice lines map-side, then per keys with a plain ``count``. This replaces
``count(DISTINCT)``, which would expand every row once per distinct and once for the other
aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,4)"
QUANTITY_TYPE = "decimal(12,0)"


def line_value(quantity: Column, price: Column) -> Column:
    """Exact line value; NULL when either side is NULL."""
    return quantity.cast(QUANTITY_TYPE) * price.cast(PRICE_TYPE)


def money(total: Column) -> Column:
    """Round an exact decimal sum once, half up, to 2 places, as DOUBLE."""
    return F.round(total, 2).cast("double")


def invoice_measures(lines: DataFrame, keys: Sequence[str], invoice: str = "InvoiceNo",
                     quantity: str = "Quantity", price: str = "UnitPrice",
                     names=("NumInvoices", "TotalQuantity", "InvoiceValue")) -> DataFrame:
    """Per key: distinct non-NULL invoices, total quantity and rounded invoice value.

    ``keys`` name columns of ``lines``; derive computed keys (a year, a week) beforehand.
    """
    staged = lines.select(*keys, F.col(invoice).alias("_inv"), F.col(quantity).alias("_q"),
                          line_value(F.col(quantity), F.col(price)).alias("_v"))
    per_invoice = staged.groupBy(*keys, "_inv").agg(F.sum("_q").alias("_q"), F.sum("_v").alias("_v"))
    n_inv, n_qty, n_val = names
    return per_invoice.groupBy(*keys).agg(
        F.count("_inv").alias(n_inv),
        F.sum("_q").cast("bigint").alias(n_qty),
        money(F.sum("_v")).alias(n_val),
    )
