-- One unkeyed ping per access hit, its time in weekday-first UTC text.
SELECT CAST(NULL AS VARCHAR) AS key,
       'Message Publishing Time - ' || strftime(timezone('UTC', accessTime), '%a %b %d %H:%M:%S UTC %Y') AS value,
       'pings' AS topic
FROM access_hits
