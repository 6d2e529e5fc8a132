-- Every order line, as stored.
SELECT ordernumber, rownum, itemid, qty, price, amount FROM order_lines
