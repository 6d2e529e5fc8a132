-- Distinct users and events per app and event type.
SELECT appName, eventType, count(DISTINCT userId) AS users, count(*) AS events
FROM user_behaviors GROUP BY appName, eventType
