-- Events naming both an item and a reading channel.
SELECT _id, appName, eventType, createTime, userId, userName, newsId, newsTitle, url, client, version, readFrom FROM user_behaviors WHERE newsId IS NOT NULL AND readFrom IS NOT NULL
