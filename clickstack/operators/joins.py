"""Equi-joins of sales order headers and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

PAIR_COLUMNS = ["ordernumber", "locationid", "dateid", "rownum", "itemid", "qty", "price", "amount"]


def inner_equi_join(headers: DataFrame, lines: DataFrame, key: str = "ordernumber") -> DataFrame:
    """Every line paired with every header row of the same order number.

    Null numbers never pair; repeated headers or lines multiply.  Both sides
    grow with the data, so no side is forced to broadcast: Spark picks a
    sort-merge join, adaptive execution may switch to a broadcast when a side
    turns out small at run time, and splits a skewed order number across tasks.
    """
    return headers.join(lines, key, "inner").select(*PAIR_COLUMNS)
