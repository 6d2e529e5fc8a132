-- Events with 2026-12-01 00:00 <= createTime < 2026-12-02 00:00 UTC.
SELECT _id, appName, eventType, createTime, userId, userName, newsId, newsTitle, url, client, version, readFrom FROM user_behaviors
WHERE createTime >= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND createTime < TIMESTAMPTZ '2026-12-02 00:00:00+00'
