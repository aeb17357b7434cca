-- Option activity per underlying, expiry, call/put and local (UTC+8) day from the deduplicated option trades.
WITH items AS (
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
ot AS (
  SELECT symbol, raw_id, trade_id, trade_time, price, qty, quote_qty, side, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, response_id, pos) AS rn
        FROM rows_ WHERE trade_id IS NOT NULL)
  WHERE rn = 1
)
SELECT CASE WHEN split_part(symbol, '-', 1) = 'BNB' THEN 'BNBUSDT' ELSE nullif(split_part(symbol, '-', 1), '') END AS underlying,
       CASE WHEN regexp_matches(split_part(symbol, '-', 2), '^\d{6}$')
            THEN CAST(try_strptime('20' || split_part(symbol, '-', 2), '%Y%m%d') AS DATE) END AS expiry,
       CASE WHEN split_part(symbol, '-', 4) IN ('C', 'P') THEN split_part(symbol, '-', 4) END AS option_type,
       CAST(timezone('UTC', trade_time) + INTERVAL 8 HOUR AS DATE) AS date,
       count(*) AS trades, CAST(sum(abs(qty)) AS DECIMAL(26,8)) AS contracts,
       CAST(sum(abs(quote_qty)) AS DECIMAL(26,8)) AS premium, CAST(sum(qty) AS DECIMAL(26,8)) AS net_qty
FROM ot
GROUP BY ALL
