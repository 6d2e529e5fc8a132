-- Final exact daily traffic per app and UTC day once every event has arrived.
SELECT appName, CAST(timezone('UTC', createTime) AS DATE) AS statisDate, count(DISTINCT userId) AS uv,
       count(*) AS pv, '1001' AS shopId, 'statisShop' AS statisType
FROM user_behaviors WHERE eventType = '1' AND newsId IS NOT NULL AND userId IS NOT NULL AND userId <> '-1'
GROUP BY 1, 2
