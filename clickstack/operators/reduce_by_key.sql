-- Access hits per client address.
SELECT clientIP, CAST(count(*) AS BIGINT) AS hits FROM access_hits GROUP BY clientIP
