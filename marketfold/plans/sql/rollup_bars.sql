-- 15m, 1h and 1d bars rolled up from the stored one-minute bars (first copy of each closed minute wins).
WITH items AS (
  SELECT r.symbol, r.fetched_at, r.response_id, j.pos,
         json_extract(r.payload, '$[' || j.pos || ']') AS it
  FROM kline_responses r, range(CAST(coalesce(json_array_length(r.payload), 0) AS BIGINT)) j(pos)
  WHERE r.market = 'spot' AND r.interval = '1m' AND json_valid(r.payload) AND json_type(r.payload) = 'ARRAY'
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
  WHERE open_time IS NOT NULL AND open_time + INTERVAL 1 MINUTE <= timezone('UTC', fetched_at)
),
m AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, open_time
                                              ORDER BY fetched_at, response_id, pos) AS rn FROM closed)
  WHERE rn = 1
),
iv(interval, secs) AS (VALUES ('15m', 900), ('1h', 3600), ('1d', 86400)),
b AS (
  SELECT m.*, iv.interval, iv.secs,
         make_timestamp(epoch_us(open_time) - epoch_us(open_time) % (CAST(iv.secs AS BIGINT) * 1000000)) AS bar_open
  FROM m CROSS JOIN iv
)
SELECT symbol, timezone('UTC', bar_open) AS open_time,
       arg_min_null(open, open_time) AS open, max(high) AS high, min(low) AS low, arg_max_null(close, open_time) AS close,
       CAST(sum(volume) AS DECIMAL(26,8)) AS volume,
       timezone('UTC', make_timestamp(epoch_us(bar_open) + CAST(any_value(secs) AS BIGINT) * 1000000 - 1000)) AS close_time,
       CAST(sum(quote_volume) AS DECIMAL(26,8)) AS quote_volume, CAST(sum(trade_count) AS BIGINT) AS trade_count,
       CAST(sum(taker_buy_volume) AS DECIMAL(26,8)) AS taker_buy_volume,
       CAST(sum(taker_buy_quote_volume) AS DECIMAL(26,8)) AS taker_buy_quote_volume, interval
FROM b GROUP BY symbol, interval, bar_open
