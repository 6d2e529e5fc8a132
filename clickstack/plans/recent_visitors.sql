-- The 100 identified visitors with the latest views, over all apps.
SELECT appName, userId, max(createTime) AS visitTime, '1001' AS shopId, 'statisShopVisitor' AS statisType
FROM user_behaviors
WHERE eventType = '1' AND newsId IS NOT NULL AND userId IS NOT NULL AND userId <> '-1'
GROUP BY appName, userId
ORDER BY visitTime DESC NULLS LAST, appName ASC NULLS FIRST, userId ASC
LIMIT 100
