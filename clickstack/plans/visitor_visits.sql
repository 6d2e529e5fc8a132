WITH views AS (
  SELECT appName, userId, newsId, createTime,
         lag(createTime) OVER (PARTITION BY appName, userId ORDER BY createTime) AS previous
  FROM user_behaviors
  WHERE eventType = '1' AND newsId IS NOT NULL AND userId <> '-1'
    AND createTime IS NOT NULL AND epoch_us(createTime) <> 0
), numbered AS (
  SELECT *, count(*) FILTER (WHERE previous IS NULL OR epoch_us(createTime) - epoch_us(previous) > 1800000000)
            OVER (PARTITION BY appName, userId ORDER BY createTime) AS visit
  FROM views
)
SELECT appName, userId, min(createTime) AS visitStart, max(createTime) AS visitEnd,
       count(*) AS views, count(DISTINCT newsId) AS items
FROM numbered GROUP BY appName, userId, visit
