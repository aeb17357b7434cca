-- Archive lines as typed trades; only lines with a blank or non-numeric time drop.
WITH f AS (
  SELECT line_id, file_name,
         list_transform(string_split(regexp_replace(line, '^\x{FEFF}', ''), ','), lambda x: trim(x)) AS f
  FROM archive_lines
),
p AS (
  SELECT line_id, file_name,
         upper(nullif(regexp_extract(file_name, '^(.+?)-trades-', 1), '')) AS symbol,
         TRY_CAST(f[1] AS BIGINT) AS trade_id,
         TRY_CAST(f[2] AS DECIMAL(18,8)) AS price,
         TRY_CAST(f[3] AS DECIMAL(26,8)) AS qty,
         TRY_CAST(f[4] AS DECIMAL(26,8)) AS quote_qty,
         TRY_CAST(f[5] AS DECIMAL(24,3)) AS t,
         CASE WHEN upper(f[6]) IN ('TRUE', 'T', '1') THEN true WHEN upper(f[6]) IN ('FALSE', 'F', '0') THEN false END AS is_buyer_maker,
         CASE WHEN upper(f[7]) IN ('TRUE', 'T', '1') THEN true WHEN upper(f[7]) IN ('FALSE', 'F', '0') THEN false END AS is_best_match
  FROM f
)
SELECT line_id, file_name, symbol, trade_id, price, qty, quote_qty,
       timezone('UTC', make_timestamp(
         (CAST(floor(CASE WHEN t > 1e15 THEN t ELSE t * 1000 END) AS BIGINT) // 1000) * 1000)) AS trade_time,
       is_buyer_maker, is_best_match
FROM p WHERE t IS NOT NULL
