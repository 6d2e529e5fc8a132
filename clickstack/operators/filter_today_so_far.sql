-- Events from 2026-12-15 00:00 to 12:00 UTC, both ends included.
SELECT _id, appName, eventType, createTime, userId, userName, newsId, newsTitle, url, client, version, readFrom FROM user_behaviors
WHERE createTime BETWEEN TIMESTAMPTZ '2026-12-15 00:00:00+00' AND TIMESTAMPTZ '2026-12-15 12:00:00+00'
