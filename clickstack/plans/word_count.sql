-- Case-sensitive frequencies of tokens split at single spaces (trailing empty tokens dropped).
WITH tokens AS (
  SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS word
  FROM text_lines
  WHERE value = '' OR rtrim(value, ' ') <> ''
)
SELECT word, count(*) AS "count" FROM tokens GROUP BY word
