-- Latest event time per user id.
SELECT userId, max(createTime) AS lastSeen FROM user_behaviors GROUP BY userId
