-- Shop traffic today, product popularity and recent visitors as one set of report rows.
WITH views AS (SELECT * FROM user_behaviors WHERE eventType = '1' AND newsId IS NOT NULL AND userId IS NOT NULL AND userId <> '-1'),
traffic AS (
  SELECT appName, DATE '2026-12-15' AS statisDate, CAST(NULL AS VARCHAR) AS newsId, CAST(NULL AS VARCHAR) AS userId,
         count(DISTINCT userId) AS uv, count(*) AS pv, CAST(NULL AS TIMESTAMPTZ) AS visitTime,
         '1001' AS shopId, 'statisShop' AS statisType
  FROM views
  WHERE createTime BETWEEN TIMESTAMPTZ '2026-12-15 00:00:00+00' AND TIMESTAMPTZ '2026-12-15 12:00:00+00'
  GROUP BY appName
),
products AS (
  SELECT appName, CAST(NULL AS DATE) AS statisDate, newsId, CAST(NULL AS VARCHAR) AS userId,
         count(DISTINCT userId) AS uv, count(*) AS pv, CAST(NULL AS TIMESTAMPTZ) AS visitTime,
         '1001' AS shopId, 'statisShopProduct' AS statisType
  FROM views GROUP BY appName, newsId
),
visitors AS (
  SELECT appName, CAST(NULL AS DATE) AS statisDate, CAST(NULL AS VARCHAR) AS newsId, userId,
         CAST(NULL AS BIGINT) AS uv, CAST(NULL AS BIGINT) AS pv, max(createTime) AS visitTime,
         '1001' AS shopId, 'statisShopVisitor' AS statisType
  FROM views GROUP BY appName, userId
  ORDER BY visitTime DESC NULLS LAST, appName ASC NULLS FIRST, userId ASC
  LIMIT 100
)
SELECT * FROM traffic UNION ALL SELECT * FROM products UNION ALL SELECT * FROM visitors
