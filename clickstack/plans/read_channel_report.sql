-- Yesterday's (2026-12-14 UTC) article views of reader-app per reading channel.
SELECT DATE '2026-12-14' AS analysisDate, readFrom AS channel, count(*) AS readCount,
       'readChannel' AS analysisType, 'reader-app' AS appName
FROM user_behaviors
WHERE createTime >= TIMESTAMPTZ '2026-12-14 00:00:00+00' AND createTime < TIMESTAMPTZ '2026-12-15 00:00:00+00'
  AND appName = 'reader-app' AND eventType = '1' AND newsId IS NOT NULL AND readFrom IN ('0', '1', '2', '3', '4', '5')
GROUP BY readFrom
ORDER BY channel
