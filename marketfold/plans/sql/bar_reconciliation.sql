-- Hourly bars built from the deduplicated trades against the downloaded hourly bars, per symbol and hour,
-- over the hours from the earliest to the latest trade.
WITH t AS (
  SELECT symbol, trade_id, trade_time, price
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn
        FROM spot_trades)
  WHERE rn = 1
),
left_bars AS (
  SELECT symbol, make_timestamp(epoch_us(trade_time) - epoch_us(trade_time) % 3600000000) AS open_time,
         arg_min(price, trade_id) AS open, max(price) AS high, min(price) AS low, arg_max(price, trade_id) AS close,
         count(*) AS trade_count
  FROM t WHERE price IS NOT NULL GROUP BY ALL
),
items AS (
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
),
right_bars AS (
  SELECT symbol, timezone('UTC', open_time) AS open_time, open, high, low, close, volume,
         timezone('UTC', close_time) AS close_time, quote_volume, trade_count, taker_buy_volume,
         taker_buy_quote_volume, CAST(open_time + INTERVAL 8 HOUR AS DATE) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, open_time
                                     ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn FROM closed)
  WHERE rn = 1
),
span AS (
  SELECT make_timestamp(epoch_us(min(trade_time)) - epoch_us(min(trade_time)) % 3600000000) AS lo,
         make_timestamp(epoch_us(max(trade_time))) AS hi
  FROM t
)
SELECT coalesce(l.symbol, r.symbol) AS symbol, timezone('UTC', coalesce(l.open_time, r.open_time)) AS open_time,
       l.symbol IS NOT NULL AS in_left, r.symbol IS NOT NULL AS in_right,
       coalesce(l.open = r.open AND l.high = r.high AND l.low = r.low AND l.close = r.close, false) AS same_ohlc,
       l.trade_count - r.trade_count AS trade_count_diff
FROM left_bars l
FULL OUTER JOIN (SELECT symbol, make_timestamp(epoch_us(open_time)) AS open_time, open, high, low, close, trade_count
                 FROM right_bars) r
  ON l.symbol = r.symbol AND l.open_time = r.open_time
, span
WHERE coalesce(l.open_time, r.open_time) BETWEEN span.lo AND span.hi
