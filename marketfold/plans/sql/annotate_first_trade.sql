-- Exercised contracts of the rebuilt universe with the time of their lowest-ID trade, cut to the second.
WITH lr AS (
  SELECT *, CAST(timezone('UTC', fetched_at) + INTERVAL 8 HOUR AS DATE) AS d FROM listing_responses
),
cur_latest AS (
  SELECT * FROM lr WHERE kind = 'option_listing' AND d = (SELECT max(d) FROM lr WHERE kind = 'option_listing')
),
cur AS (
  SELECT DISTINCT trim(json_extract_string(c.payload, '$.optionSymbols[' || j.pos || '].symbol')) AS symbol
  FROM cur_latest c, range(CAST(coalesce(json_array_length(c.payload, '$.optionSymbols'), 0) AS BIGINT)) j(pos)
),
ex_items AS (
  SELECT r.fetched_at, r.response_id, j.pos,
         json_extract_string(r.payload, '$[' || j.pos || '].symbol') AS symbol,
         TRY_CAST(json_extract_string(r.payload, '$[' || j.pos || '].expiryDate') AS BIGINT) AS e
  FROM listing_responses r, range(CAST(coalesce(json_array_length(r.payload), 0) AS BIGINT)) j(pos)
  WHERE r.kind = 'exercise' AND json_valid(r.payload) AND json_type(r.payload) = 'ARRAY'
),
ex AS (
  SELECT symbol, CAST(make_timestamp(e * 1000) + INTERVAL 8 HOUR AS DATE) AS exercise_expiry_date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
        FROM ex_items WHERE symbol IS NOT NULL)
  WHERE rn = 1
),
listings AS (
  SELECT symbol, 1 AS is_history, exercise_expiry_date FROM ex
  UNION ALL
  SELECT symbol, 0 AS is_history, CAST(NULL AS DATE) AS exercise_expiry_date FROM cur
  WHERE symbol IS NOT NULL AND symbol <> '' AND symbol NOT IN (SELECT symbol FROM ex)
),
starts AS (
  SELECT symbol, is_history, exercise_expiry_date AS d,
         CAST(last_day(exercise_expiry_date) AS DATE)
           - CAST((dayofweek(last_day(exercise_expiry_date)) - 5 + 7) % 7 AS INTEGER) AS last_fri
  FROM listings
),
dated AS (
  SELECT symbol, is_history, d AS exercise_expiry_date,
         CASE
           WHEN d IS NULL THEN CAST(NULL AS DATE)
           WHEN d = last_fri AND month(d) IN (3, 6, 9, 12) THEN CAST(date_trunc('month', d - INTERVAL 3 MONTH) AS DATE)
           WHEN d = last_fri THEN CAST(date_trunc('month', d - INTERVAL 1 MONTH) AS DATE)
           WHEN dayofweek(d) = 5 THEN CAST(d - INTERVAL 11 DAY AS DATE)
           ELSE CAST(d - INTERVAL 7 DAY AS DATE)
         END AS start_download_date
  FROM starts
),
items AS (
  SELECT r.symbol, r.fetched_at, r.response_id, j.pos,
         json_extract(r.payload, '$[' || j.pos || ']') AS it
  FROM market_responses r, range(CAST(coalesce(json_array_length(r.payload), 0) AS BIGINT)) j(pos)
  WHERE r.endpoint = 'option_trades' AND json_valid(r.payload) AND json_type(r.payload) = 'ARRAY'
),
rows_ AS (
  SELECT symbol,
         TRY_CAST(trim(json_extract_string(it, '$.id')) AS BIGINT) AS raw_id,
         TRY_CAST(trim(json_extract_string(it, '$.tradeId')) AS BIGINT) AS trade_id,
         timezone('UTC', make_timestamp(TRY_CAST(json_extract_string(it, '$.time') AS BIGINT) * 1000)) AS trade_time,
         TRY_CAST(trim(json_extract_string(it, '$.price')) AS DECIMAL(18,8)) AS price,
         TRY_CAST(trim(json_extract_string(it, '$.qty')) AS DECIMAL(26,8)) AS qty,
         TRY_CAST(trim(json_extract_string(it, '$.quoteQty')) AS DECIMAL(26,8)) AS quote_qty,
         TRY_CAST(trim(json_extract_string(it, '$.side')) AS INTEGER) AS side,
         fetched_at, response_id, pos
  FROM items
),
otrades AS (
  SELECT symbol, raw_id, trade_id, trade_time, price, qty, quote_qty, side, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, response_id, pos) AS rn
        FROM rows_ WHERE trade_id IS NOT NULL)
  WHERE rn = 1
),
firsts AS (
  SELECT symbol, arg_min(trade_time, trade_id) AS t FROM otrades GROUP BY symbol
)
SELECT d.symbol, d.is_history, d.exercise_expiry_date, d.start_download_date,
       CASE WHEN d.is_history = 1 THEN timezone('UTC', date_trunc('second', timezone('UTC', f.t))) END AS first_trade_time
FROM dated d LEFT JOIN firsts f ON d.symbol = f.symbol
