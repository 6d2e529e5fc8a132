-- The collection under its declared eleven fields.
SELECT appName, eventType, createTime, userId, userName, newsId, newsTitle, url, client, version, readFrom
FROM user_behaviors
