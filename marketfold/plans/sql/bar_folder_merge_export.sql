-- Every closed hourly spot bar copy, repeats included, ordered by open time, symbol and arrival.
WITH items AS (
  SELECT r.symbol, r.fetched_at, r.response_id, j.pos,
         json_extract(r.payload, '$[' || j.pos || ']') AS it
  FROM kline_responses r, range(CAST(coalesce(json_array_length(r.payload), 0) AS BIGINT)) j(pos)
  WHERE r.market = 'spot' AND r.interval = '1h' AND json_valid(r.payload) AND json_type(r.payload) = 'ARRAY'
),
bars AS (
  SELECT symbol, fetched_at, response_id, pos,
         make_timestamp(TRY_CAST(json_extract_string(it, '$[0]') AS BIGINT) * 1000) AS open_time,
         TRY_CAST(json_extract_string(it, '$[1]') AS DECIMAL(18,8)) AS open,
         TRY_CAST(json_extract_string(it, '$[2]') AS DECIMAL(18,8)) AS high,
         TRY_CAST(json_extract_string(it, '$[3]') AS DECIMAL(18,8)) AS low,
         TRY_CAST(json_extract_string(it, '$[4]') AS DECIMAL(18,8)) AS close,
         TRY_CAST(json_extract_string(it, '$[5]') AS DECIMAL(26,8)) AS volume,
         make_timestamp(TRY_CAST(json_extract_string(it, '$[6]') AS BIGINT) * 1000) AS close_time,
         TRY_CAST(json_extract_string(it, '$[7]') AS DECIMAL(26,8)) AS quote_volume,
         TRY_CAST(json_extract_string(it, '$[8]') AS BIGINT) AS trade_count,
         TRY_CAST(json_extract_string(it, '$[9]') AS DECIMAL(26,8)) AS taker_buy_volume,
         TRY_CAST(json_extract_string(it, '$[10]') AS DECIMAL(26,8)) AS taker_buy_quote_volume
  FROM items
),
closed AS (
  SELECT * FROM bars
  WHERE open_time IS NOT NULL AND open_time + INTERVAL 1 HOUR <= timezone('UTC', fetched_at)
)
SELECT symbol, timezone('UTC', open_time) AS open_time, open, high, low, close, volume,
       timezone('UTC', close_time) AS close_time, quote_volume, trade_count, taker_buy_volume,
       taker_buy_quote_volume, CAST(open_time + INTERVAL 8 HOUR AS DATE) AS date
FROM closed
ORDER BY open_time, symbol, fetched_at, response_id, pos
