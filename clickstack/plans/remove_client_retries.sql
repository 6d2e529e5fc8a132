SELECT * EXCLUDE (place) FROM (
  SELECT _id, appName, eventType, createTime, userId, userName, newsId, newsTitle, url, client, version, readFrom,
         CASE WHEN epoch_us(createTime) <> 0 THEN count(*) OVER event ELSE 1 END AS copies,
         CASE WHEN epoch_us(createTime) <> 0 THEN row_number() OVER (event ORDER BY _id) ELSE 1 END AS place
  FROM user_behaviors
  WINDOW event AS (PARTITION BY appName, eventType, createTime, userId, userName, newsId, newsTitle, url, client, version, readFrom)
) WHERE place = 1
