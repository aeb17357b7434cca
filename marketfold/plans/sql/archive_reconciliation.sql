-- Archive against API trades per symbol and UTC day: counts, ID sets, values.
WITH t AS (
  SELECT symbol, trade_id, trade_time, price, qty, quote_qty, is_buyer_maker, is_best_match, fetched_at,
         CAST(timezone('UTC', trade_time) + INTERVAL 8 HOUR AS DATE) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn
        FROM spot_trades)
  WHERE rn = 1
),
f AS (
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
),
imported AS (
SELECT line_id, file_name, symbol, trade_id, price, qty, quote_qty,
       timezone('UTC', make_timestamp(
         (CAST(floor(CASE WHEN t > 1e15 THEN t ELSE t * 1000 END) AS BIGINT) // 1000) * 1000)) AS trade_time,
       is_buyer_maker, is_best_match
FROM p WHERE t IS NOT NULL
),
a AS (
  SELECT symbol, CAST(regexp_extract(file_name, '^(.+)-trades-(\d{4}-\d{2}-\d{2})\.csv$', 2) AS DATE) AS day,
         trade_id, price, qty, quote_qty, trade_time, is_buyer_maker, is_best_match
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY line_id) AS rn
        FROM imported WHERE trade_id IS NOT NULL)
  WHERE rn = 1
),
covered AS (
  SELECT DISTINCT upper(regexp_extract(file_name, '^(.+)-trades-(\d{4}-\d{2}-\d{2})\.csv$', 1)) AS symbol,
         CAST(regexp_extract(file_name, '^(.+)-trades-(\d{4}-\d{2}-\d{2})\.csv$', 2) AS DATE) AS day
  FROM archive_lines WHERE regexp_matches(file_name, '^(.+)-trades-(\d{4}-\d{2}-\d{2})\.csv$')
),
b AS (
  SELECT t.symbol, CAST(timezone('UTC', t.trade_time) AS DATE) AS day, t.trade_id, t.price, t.qty, t.quote_qty,
         t.trade_time, t.is_buyer_maker, t.is_best_match
  FROM t JOIN covered c ON c.symbol = t.symbol AND c.day = CAST(timezone('UTC', t.trade_time) AS DATE)
),
m AS (
  SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.day, b.day) AS day, coalesce(a.trade_id, b.trade_id) AS trade_id,
         a.trade_id IS NOT NULL AS in_a, b.trade_id IS NOT NULL AS in_b,
         a.price AS a_price, b.price AS b_price, a.qty AS a_qty, b.qty AS b_qty,
         a.trade_time AS a_trade_time, b.trade_time AS b_trade_time,
         a.price IS DISTINCT FROM b.price AS d_price, a.qty IS DISTINCT FROM b.qty AS d_qty,
         a.quote_qty IS DISTINCT FROM b.quote_qty AS d_quote_qty, a.trade_time IS DISTINCT FROM b.trade_time AS d_trade_time,
         a.is_buyer_maker IS DISTINCT FROM b.is_buyer_maker AS d_is_buyer_maker,
         a.is_best_match IS DISTINCT FROM b.is_best_match AS d_is_best_match
  FROM a FULL OUTER JOIN b ON a.symbol = b.symbol AND a.day = b.day AND a.trade_id = b.trade_id
)
SELECT symbol, day, left_count, right_count, left_count - right_count AS count_diff,
       left_count = right_count AS count_match,
       left_count = right_count AND shared = left_count AS id_match,
       shared > 0 AND differ = 0 AS data_match,
       left_count = right_count AND shared = left_count AND shared > 0 AND differ = 0 AS overall_match
FROM (
  SELECT symbol, day, count(*) FILTER (WHERE in_a) AS left_count, count(*) FILTER (WHERE in_b) AS right_count,
         count(*) FILTER (WHERE in_a AND in_b) AS shared,
         count(*) FILTER (WHERE in_a AND in_b AND (d_price OR d_qty OR d_quote_qty OR d_trade_time OR d_is_buyer_maker OR d_is_best_match)) AS differ
  FROM m GROUP BY symbol, day
) WHERE left_count > 0
