-- reader-app's article views.
SELECT _id, appName, eventType, createTime, userId, userName, newsId, newsTitle, url, client, version, readFrom FROM user_behaviors WHERE appName = 'reader-app' AND eventType = '1'
