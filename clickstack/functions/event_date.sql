-- UTC calendar day of each event.
SELECT _id, CAST(timezone('UTC', createTime) AS DATE) AS eventDate FROM user_behaviors
