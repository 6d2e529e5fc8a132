-- Final reader-app views per UTC day and channel once every event has arrived.
SELECT CAST(timezone('UTC', createTime) AS DATE) AS analysisDate, readFrom AS channel, count(*) AS readCount,
       'readChannel' AS analysisType, 'reader-app' AS appName
FROM user_behaviors WHERE appName = 'reader-app' AND eventType = '1' AND newsId IS NOT NULL AND readFrom IN ('0', '1', '2', '3', '4', '5')
GROUP BY 1, 2
