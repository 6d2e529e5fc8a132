-- Order lines paired with the header rows of their order.
SELECT h.ordernumber, h.locationid, h.dateid, l.rownum, l.itemid, l.qty, l.price, l.amount
FROM order_headers h JOIN order_lines l ON h.ordernumber = l.ordernumber
