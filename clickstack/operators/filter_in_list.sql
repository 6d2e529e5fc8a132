-- Events read through a known channel code.
SELECT _id, appName, eventType, createTime, userId, userName, newsId, newsTitle, url, client, version, readFrom FROM user_behaviors WHERE readFrom IN ('0', '1', '2', '3', '4', '5')
