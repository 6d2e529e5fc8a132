-- Unique visitors and page views of identified views per app and item, all history.
SELECT appName, newsId, count(DISTINCT userId) AS uv, count(*) AS pv,
       '1001' AS shopId, 'statisShopProduct' AS statisType
FROM user_behaviors
WHERE eventType = '1' AND newsId IS NOT NULL AND userId IS NOT NULL AND userId <> '-1'
GROUP BY appName, newsId
ORDER BY uv DESC, pv DESC
