-- Archive files with symbol, UTC day, span and whole-day flag from the name.
WITH f AS (SELECT file_name, count(*) AS lines FROM archive_lines GROUP BY file_name),
p AS (
  SELECT file_name, lines,
         nullif(regexp_extract(file_name, '^(.+)-trades-(\d{4}-\d{2}-\d{2})\.csv$', 1), '') AS s,
         nullif(regexp_extract(file_name, '^(.+)-trades-(\d{4}-\d{2}-\d{2})\.csv$', 2), '') AS d
  FROM f
)
SELECT file_name, upper(s) AS symbol, CAST(d AS DATE) AS day,
       CAST(CAST(d AS DATE) AS TIMESTAMP) AS span_start,
       CAST(CAST(d AS DATE) AS TIMESTAMP) + INTERVAL 86399999 MILLISECOND AS span_end,
       s IS NOT NULL AND d IS NOT NULL AS whole_day, lines
FROM p
