-- Aggregate-trade pages decoded; the first copy of each (symbol, agg_id) wins.
WITH items AS (
  SELECT r.symbol, r.fetched_at, r.response_id, j.pos,
         json_extract(r.payload, '$[' || j.pos || ']') AS it
  FROM market_responses r, range(CAST(coalesce(json_array_length(r.payload), 0) AS BIGINT)) j(pos)
  WHERE r.endpoint = 'agg_trades' AND json_valid(r.payload) AND json_type(r.payload) = 'ARRAY'
),
rows_ AS (
  SELECT symbol,
         TRY_CAST(json_extract_string(it, '$.a') AS BIGINT) AS agg_id,
         TRY_CAST(json_extract_string(it, '$.f') AS BIGINT) AS first_trade_id,
         TRY_CAST(json_extract_string(it, '$.l') AS BIGINT) AS last_trade_id,
         timezone('UTC', make_timestamp(TRY_CAST(json_extract_string(it, '$.T') AS BIGINT) * 1000)) AS trade_time,
         TRY_CAST(json_extract_string(it, '$.p') AS DECIMAL(18,8)) AS price,
         TRY_CAST(json_extract_string(it, '$.q') AS DECIMAL(26,8)) AS qty,
         CASE lower(json_extract_string(it, '$.m')) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_buyer_maker,
         CASE lower(json_extract_string(it, '$.M')) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_best_match,
         fetched_at, response_id, pos
  FROM items
)
SELECT symbol, agg_id, first_trade_id, last_trade_id, trade_time, price, qty, is_buyer_maker, is_best_match,
       fetched_at, CAST(timezone('UTC', trade_time) + INTERVAL 8 HOUR AS DATE) AS date
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, agg_id ORDER BY fetched_at, response_id, pos) AS rn FROM rows_)
WHERE rn = 1
