-- Events per UTC event day and how many were stored more than 1 hour, 1 day and 7 days after their time.
WITH delays AS (
  SELECT CAST(timezone('UTC', createTime) AS DATE) AS eventDate,
         CAST(floor((epoch_us(to_timestamp(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT))) - epoch_us(createTime))
                    / 1000000.0) AS BIGINT) AS late
  FROM user_behaviors
)
SELECT eventDate, count(*) AS events,
       count(*) FILTER (WHERE late > 3600) AS late_1h,
       count(*) FILTER (WHERE late > 86400) AS late_1d,
       count(*) FILTER (WHERE late > 604800) AS late_7d,
       max(late) AS max_lateness_seconds
FROM delays GROUP BY eventDate
