-- Stored channel counts against the events as they are now, per app, UTC day and channel.
WITH due AS (
  SELECT appName, CAST(timezone('UTC', createTime) AS DATE) AS day, readFrom, count(*) AS n
  FROM user_behaviors
  WHERE eventType = '1' AND newsId IS NOT NULL AND createTime IS NOT NULL AND readFrom IN ('0', '1', '2', '3', '4', '5')
  GROUP BY ALL
), kept AS (
  SELECT appName, analysisDate AS day, channel, count(*) AS n, sum(readCount) AS total
  FROM behavior_statistics WHERE analysisType = 'readChannel' GROUP BY ALL
), groups AS (
  SELECT appName, day, readFrom AS channel FROM due UNION SELECT appName, day, channel FROM kept
)
SELECT g.appName, g.day AS analysisDate, g.channel, coalesce(k.n, 0) AS storedRows, k.total AS storedCount,
       coalesce(d.n, 0) AS eventCount,
       CASE WHEN k.n IS NULL THEN 'missing' WHEN d.n IS NULL THEN 'surplus' WHEN k.n > 1 THEN 'repeated'
            WHEN k.total = d.n THEN 'right' ELSE 'stale' END AS status
FROM groups g
LEFT JOIN due d ON d.appName IS NOT DISTINCT FROM g.appName AND d.day IS NOT DISTINCT FROM g.day
  AND d.readFrom IS NOT DISTINCT FROM g.channel
LEFT JOIN kept k ON k.appName IS NOT DISTINCT FROM g.appName AND k.day IS NOT DISTINCT FROM g.day
  AND k.channel IS NOT DISTINCT FROM g.channel
