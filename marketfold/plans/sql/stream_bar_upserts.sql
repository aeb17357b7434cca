-- Every bar table after the stream: closed bars of all markets and intervals (spot and perp decoded by position,
-- options by key), the newest copy winning except spot one-minute bars, where the first copy wins.
WITH items AS (
  SELECT r.market, r.interval, r.symbol, r.fetched_at, r.response_id, j.pos,
         json_extract(r.payload, '$[' || j.pos || ']') AS it
  FROM kline_responses r, range(CAST(coalesce(json_array_length(r.payload), 0) AS BIGINT)) j(pos)
  WHERE json_valid(r.payload) AND json_type(r.payload) = 'ARRAY'
),
pos_bars AS (
  SELECT market, interval, symbol, fetched_at, response_id, pos,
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
  FROM items WHERE market <> 'option'
),
key_bars AS (
  SELECT market, interval, symbol, fetched_at, response_id, pos,
         make_timestamp(TRY_CAST(trim(json_extract_string(it, '$.openTime')) AS BIGINT) * 1000) AS open_time,
         TRY_CAST(trim(json_extract_string(it, '$.open')) AS DECIMAL(18,8)) AS open,
         TRY_CAST(trim(json_extract_string(it, '$.high')) AS DECIMAL(18,8)) AS high,
         TRY_CAST(trim(json_extract_string(it, '$.low')) AS DECIMAL(18,8)) AS low,
         TRY_CAST(trim(json_extract_string(it, '$.close')) AS DECIMAL(18,8)) AS close,
         TRY_CAST(trim(json_extract_string(it, '$.amount')) AS DECIMAL(26,8)) AS volume,
         make_timestamp(TRY_CAST(trim(json_extract_string(it, '$.closeTime')) AS BIGINT) * 1000) AS close_time,
         TRY_CAST(trim(json_extract_string(it, '$.volume')) AS DECIMAL(26,8)) AS quote_volume,
         TRY_CAST(trim(json_extract_string(it, '$.tradeCount')) AS BIGINT) AS trade_count,
         TRY_CAST(trim(json_extract_string(it, '$.takerAmount')) AS DECIMAL(26,8)) AS taker_buy_volume,
         TRY_CAST(trim(json_extract_string(it, '$.takerVolume')) AS DECIMAL(26,8)) AS taker_buy_quote_volume
  FROM items
  WHERE market = 'option' AND json_type(it) = 'OBJECT'
    AND json_exists(it, '$.openTime') AND json_exists(it, '$.open') AND json_exists(it, '$.high')
    AND json_exists(it, '$.low') AND json_exists(it, '$.close') AND json_exists(it, '$.amount')
    AND json_exists(it, '$.closeTime') AND json_exists(it, '$.volume') AND json_exists(it, '$.tradeCount')
    AND json_exists(it, '$.takerAmount') AND json_exists(it, '$.takerVolume')
),
closed AS (
  SELECT * FROM (SELECT * FROM pos_bars UNION ALL SELECT * FROM key_bars)
  WHERE open_time IS NOT NULL
    AND open_time + CASE interval WHEN '1d' THEN INTERVAL 1 DAY WHEN '1h' THEN INTERVAL 1 HOUR
                                  WHEN '15m' THEN INTERVAL 15 MINUTE WHEN '1m' THEN INTERVAL 1 MINUTE END
        <= timezone('UTC', fetched_at)
),
ranked AS (
  SELECT *,
         CASE WHEN market = 'spot' AND interval = '1m'
              THEN row_number() OVER (PARTITION BY market, interval, symbol, open_time
                                      ORDER BY fetched_at, response_id, pos)
              ELSE row_number() OVER (PARTITION BY market, interval, symbol, open_time
                                      ORDER BY fetched_at DESC, response_id DESC, pos DESC)
         END AS rn
  FROM closed
)
SELECT symbol, timezone('UTC', open_time) AS open_time, open, high, low, close, volume,
       timezone('UTC', close_time) AS close_time, quote_volume, trade_count, taker_buy_volume,
       taker_buy_quote_volume, CAST(open_time + INTERVAL 8 HOUR AS DATE) AS date, market, interval
FROM ranked WHERE rn = 1
