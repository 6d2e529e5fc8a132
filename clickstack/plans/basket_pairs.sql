WITH baskets AS (SELECT DISTINCT ordernumber, itemid FROM order_lines WHERE ordernumber IS NOT NULL),
total AS (SELECT count(DISTINCT ordernumber) AS n FROM baskets),
items AS (SELECT itemid, count(*) AS held FROM baskets WHERE itemid IS NOT NULL GROUP BY itemid),
pairs AS (
  SELECT a.itemid, b.itemid AS withItem, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.ordernumber = b.ordernumber AND a.itemid <> b.itemid
  GROUP BY ALL
)
SELECT p.itemid, withItem, orders, orders / x.held AS confidence,
       CAST(orders AS DOUBLE) * n / (CAST(x.held AS DOUBLE) * y.held) AS lift
FROM pairs p JOIN items x ON x.itemid = p.itemid JOIN items y ON y.itemid = withItem, total
WHERE orders * 10000 >= n
