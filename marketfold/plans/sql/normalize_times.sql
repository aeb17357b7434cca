-- Archive epoch numbers (unit decided per value) and stored local wall-clock text as instants cut to milliseconds.
WITH a AS (
  SELECT line_id,
         trim(string_split(regexp_replace(line, '^' || chr(65279), ''), ',')[5]) AS raw
  FROM archive_lines
),
an AS (
  SELECT line_id, raw, TRY_CAST(trim(raw) AS DECIMAL(24,3)) AS n FROM a
),
au AS (
  SELECT line_id, raw,
         CASE WHEN n >= 0 AND n < 1e16 THEN
           CAST(floor(CASE WHEN n > 1e15 THEN n WHEN n > 1e12 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT) END AS us
  FROM an
),
s AS (
  SELECT DISTINCT batch, pos, time_text FROM spot_trades
),
sw AS (
  SELECT batch, pos, time_text,
         CASE WHEN regexp_full_match(trim(time_text), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
              THEN TRY_CAST(trim(time_text) AS TIMESTAMP) END AS wall
  FROM s
)
SELECT 'archive_lines' AS source, CAST(line_id AS VARCHAR) AS ref, raw,
       timezone('UTC', make_timestamp(us - us % 1000)) AS instant
FROM au
UNION ALL
SELECT 'spot_trades', batch || ':' || CAST(pos AS VARCHAR), time_text,
       timezone('UTC', make_timestamp(epoch_us(wall - INTERVAL 8 HOUR) - epoch_us(wall - INTERVAL 8 HOUR) % 1000))
FROM sw
