-- Events of known users.
SELECT _id, appName, eventType, createTime, userId, userName, newsId, newsTitle, url, client, version, readFrom FROM user_behaviors WHERE userId IS NOT NULL AND userId <> '-1'
