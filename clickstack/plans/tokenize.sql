-- One row per token with its 0-based position in its line.
WITH split_lines AS (
  SELECT value AS line, string_split(rtrim(value, ' '), ' ') AS tokens
  FROM text_lines
  WHERE value = '' OR rtrim(value, ' ') <> ''
)
SELECT line, CAST(unnest(range(len(tokens))) AS INTEGER) AS pos, unnest(tokens) AS token FROM split_lines
