-- Access times as UTC day, date-time and weekday-first text.
SELECT hit_id,
       strftime(timezone('UTC', accessTime), '%Y-%m-%d') AS day_text,
       strftime(timezone('UTC', accessTime), '%Y-%m-%d %H:%M:%S') AS time_text,
       strftime(timezone('UTC', accessTime), '%a %b %d %H:%M:%S UTC %Y') AS long_text
FROM access_hits
