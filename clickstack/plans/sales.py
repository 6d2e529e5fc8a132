"""Sales analysis: totals per store location, large order lines.

``location_sales`` joins order headers to order lines on the order number and
sums quantity and amount per header location.  Lines are first summed per
order number (map-side partial aggregation), so the join meets one row per
order instead of every line: an order holding a large share of all lines no
longer lands on one join task, and the join shuffles far less data.  The
result is the same because sums distribute over the join: a header stored
twice still counts its order's lines twice, and a sum over only null values
stays null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstack.functions.render import joined_line
from clickstack.operators.aggregates import TOTAL_AMOUNT_TYPE, order_totals

LOCATION_SALES_COLUMNS = ["locationid", "totalqty", "totalamount"]


def location_sales(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Total quantity and amount per header location (as stored; null is a location)."""
    per_order = order_totals(lines.where(F.col("ordernumber").isNotNull()))
    paired = headers.select("ordernumber", "locationid").join(per_order, "ordernumber", "inner")
    return (
        paired.groupBy("locationid")
        .agg(
            F.sum("totalqty").alias("totalqty"),
            F.sum("totalamount").cast(TOTAL_AMOUNT_TYPE).alias("totalamount"),
        )
        .select(*LOCATION_SALES_COLUMNS)
    )


def large_order_lines(lines: DataFrame, threshold: Decimal | int | str = 3000) -> DataFrame:
    """Order lines whose amount is strictly above the threshold, compared as exact decimals."""
    limit = F.lit(Decimal(str(threshold)))
    return lines.where(F.col("amount") > limit).select("ordernumber", "amount")


def location_lines(sales: DataFrame, label: str | None = None) -> DataFrame:
    """``locationid totalqty totalamount [label]`` text lines; nulls print as ``null``."""
    columns = ["locationid", "totalqty", "totalamount"] + ([label] if label else [])
    return sales.select(joined_line(" ", *columns).alias("value"))
