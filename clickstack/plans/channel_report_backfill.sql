-- reader-app views per UTC day and channel for 2026-12-08 to 2026-12-14.
SELECT CAST(timezone('UTC', createTime) AS DATE) AS analysisDate, readFrom AS channel, count(*) AS readCount,
       'readChannel' AS analysisType, 'reader-app' AS appName
FROM user_behaviors
WHERE createTime >= TIMESTAMPTZ '2026-12-08 00:00:00+00' AND createTime < TIMESTAMPTZ '2026-12-15 00:00:00+00'
  AND appName = 'reader-app' AND eventType = '1' AND newsId IS NOT NULL AND readFrom IN ('0', '1', '2', '3', '4', '5')
GROUP BY 1, 2
ORDER BY analysisDate, channel
