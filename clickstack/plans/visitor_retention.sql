WITH seen AS (
  SELECT DISTINCT appName, userId, CAST(date_trunc('week', createTime AT TIME ZONE 'UTC') AS DATE) AS week
  FROM user_behaviors
  WHERE eventType = '1' AND newsId IS NOT NULL AND userId <> '-1'
    AND createTime IS NOT NULL AND epoch_us(createTime) <> 0
), cohorts AS (
  SELECT *, min(week) OVER (PARTITION BY appName, userId) AS cohortWeek FROM seen
), sizes AS (
  SELECT appName, cohortWeek, count(*) AS cohortSize FROM cohorts WHERE week = cohortWeek GROUP BY ALL
), counts AS (
  SELECT appName, cohortWeek, CAST((week - cohortWeek) / 7 AS INTEGER) AS weeksLater, count(*) AS visitors
  FROM cohorts GROUP BY ALL
)
SELECT c.appName, c.cohortWeek, weeksLater, visitors, cohortSize, visitors / cohortSize AS share
FROM counts c JOIN sizes s ON c.appName IS NOT DISTINCT FROM s.appName AND c.cohortWeek = s.cohortWeek
