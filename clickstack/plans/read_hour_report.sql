-- Yesterday's (2026-12-14 UTC) article views of reader-app per hour of day.
SELECT DATE '2026-12-14' AS analysisDate, lpad(CAST(hour(timezone('UTC', createTime)) AS VARCHAR), 2, '0') AS channel,
       count(*) AS readCount, 'readHour' AS analysisType, 'reader-app' AS appName
FROM user_behaviors
WHERE createTime >= TIMESTAMPTZ '2026-12-14 00:00:00+00' AND createTime < TIMESTAMPTZ '2026-12-15 00:00:00+00'
  AND appName = 'reader-app' AND eventType = '1' AND newsId IS NOT NULL
GROUP BY 2
ORDER BY channel
