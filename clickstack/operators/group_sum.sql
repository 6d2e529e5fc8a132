-- Quantity and exact amount per order number.
SELECT ordernumber, CAST(sum(qty) AS BIGINT) AS totalqty, CAST(sum(amount) AS DECIMAL(28, 2)) AS totalamount
FROM order_lines GROUP BY ordernumber
