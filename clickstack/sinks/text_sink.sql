-- Location totals as space-separated lines, null printed as null.
WITH totals AS (
  SELECT h.locationid, CAST(sum(l.qty) AS BIGINT) AS totalqty, CAST(sum(l.amount) AS DECIMAL(28, 2)) AS totalamount
  FROM order_headers h JOIN order_lines l ON h.ordernumber = l.ordernumber
  GROUP BY h.locationid
)
SELECT concat_ws(' ', coalesce(locationid, 'null'), coalesce(CAST(totalqty AS VARCHAR), 'null'),
                 coalesce(CAST(totalamount AS VARCHAR), 'null')) AS value
FROM totals
