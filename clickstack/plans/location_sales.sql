-- Quantity and exact amount per header location.
SELECT h.locationid, CAST(sum(l.qty) AS BIGINT) AS totalqty, CAST(sum(l.amount) AS DECIMAL(28, 2)) AS totalamount
FROM order_headers h JOIN order_lines l ON h.ordernumber = l.ordernumber
GROUP BY h.locationid
