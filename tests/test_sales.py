"""Sales totals, the join and the amount threshold on hand-made orders."""

from __future__ import annotations

from decimal import Decimal

from clickstack.operators.joins import inner_equi_join
from clickstack.plans import sales
from clickstack.schemas import ORDER_HEADER_SCHEMA, ORDER_LINE_SCHEMA


def _frames(spark):
    headers = spark.createDataFrame(
        [("o1", "L1", None), ("o2", "L1", None), ("o3", "L2", None), (None, "L3", None), ("o4", "l1", None),
         ("o4", "l1", None)], ORDER_HEADER_SCHEMA)
    lines = spark.createDataFrame(
        [("o1", 1, "i", 2, None, Decimal("3000.00")), ("o1", 2, "i", 1, None, Decimal("3000.01")),
         ("o2", 1, "i", None, None, Decimal("10.00")), ("o9", 1, "i", 5, None, Decimal("9000.00")),
         (None, 1, "i", 1, None, Decimal("1.00")), ("o4", 1, "i", -1, None, None)], ORDER_LINE_SCHEMA)
    return headers, lines


def test_location_sales(spark):
    headers, lines = _frames(spark)
    got = {r.locationid: (r.totalqty, r.totalamount) for r in sales.location_sales(headers, lines).collect()}
    assert got == {"L1": (3, Decimal("6010.01")), "l1": (-2, None)}


def test_join_multiplies_repeated_headers(spark):
    headers, lines = _frames(spark)
    assert inner_equi_join(headers, lines).count() == 5


def test_threshold_is_strict(spark):
    _, lines = _frames(spark)
    got = sorted((r.ordernumber, r.amount) for r in sales.large_order_lines(lines).collect())
    assert got == [("o1", Decimal("3000.01")), ("o9", Decimal("9000.00"))]


def test_location_lines_print_null(spark):
    headers, lines = _frames(spark)
    got = {r.value for r in sales.location_lines(sales.location_sales(headers, lines)).collect()}
    assert got == {"L1 3 6010.01", "l1 -2 null"}
