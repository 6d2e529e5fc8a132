-- Events per UTC day and reading channel.
SELECT CAST(timezone('UTC', createTime) AS DATE) AS eventDate, readFrom AS channel, count(*) AS events
FROM user_behaviors GROUP BY 1, 2
