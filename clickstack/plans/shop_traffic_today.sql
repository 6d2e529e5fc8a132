-- Unique visitors and page views of identified views per app, 2026-12-15 00:00 to 12:00 UTC.
SELECT appName, DATE '2026-12-15' AS statisDate, count(DISTINCT userId) AS uv, count(*) AS pv,
       '1001' AS shopId, 'statisShop' AS statisType
FROM user_behaviors
WHERE eventType = '1' AND newsId IS NOT NULL AND userId IS NOT NULL AND userId <> '-1'
  AND createTime BETWEEN TIMESTAMPTZ '2026-12-15 00:00:00+00' AND TIMESTAMPTZ '2026-12-15 12:00:00+00'
GROUP BY appName
