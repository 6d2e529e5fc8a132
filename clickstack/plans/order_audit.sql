-- Orders with a null number, no or several headers, no lines, or repeated lines, and what they add to the totals.
WITH numbers AS (
  SELECT ordernumber FROM order_headers UNION SELECT ordernumber FROM order_lines
), headers AS (
  SELECT ordernumber, count(*) AS n, count(DISTINCT locationid) AS locations FROM order_headers GROUP BY ordernumber
), lines AS (
  SELECT ordernumber, count(*) AS n, sum(amount) AS amount FROM order_lines GROUP BY ordernumber
), different AS (
  SELECT ordernumber, count(*) AS n
  FROM (SELECT DISTINCT ordernumber, rownum, itemid, qty, price, amount FROM order_lines) GROUP BY ordernumber
), orders AS (
  SELECT o.ordernumber, coalesce(h.n, 0) AS headerRows, coalesce(h.locations, 0) AS locations,
         coalesce(l.n, 0) AS lineRows, coalesce(l.n - d.n, 0) AS repeatedLines, coalesce(l.amount, 0) AS amount
  FROM numbers o
  LEFT JOIN headers h ON h.ordernumber IS NOT DISTINCT FROM o.ordernumber
  LEFT JOIN lines l ON l.ordernumber IS NOT DISTINCT FROM o.ordernumber
  LEFT JOIN different d ON d.ordernumber IS NOT DISTINCT FROM o.ordernumber
)
SELECT *, CASE WHEN ordernumber IS NULL THEN 0 ELSE amount * headerRows END AS countedAmount
FROM orders
WHERE ordernumber IS NULL OR headerRows <> 1 OR lineRows = 0 OR repeatedLines > 0
