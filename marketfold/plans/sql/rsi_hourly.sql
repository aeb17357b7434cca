-- Hourly RSI at 12, 36 and 60 by the row-by-row recursion.
WITH RECURSIVE bars AS (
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
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, open_time
                                     ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn FROM closed)
  WHERE rn = 1
),
c AS (
  SELECT symbol, open_time, close, row_number() OVER (PARTITION BY symbol ORDER BY open_time) AS rn,
         CAST(close - lag(close) OVER (PARTITION BY symbol ORDER BY open_time) AS DOUBLE) AS d
  FROM bars
),
x AS (
  SELECT symbol, open_time, close, rn,
         CASE WHEN d > 0 THEN d WHEN d IS NOT NULL THEN 0.0 END AS g,
         CASE WHEN d < 0 THEN -d WHEN d IS NOT NULL THEN 0.0 END AS l
  FROM c
),
r AS (
  SELECT symbol, open_time, close, rn, CASE WHEN g IS NOT NULL THEN 1 ELSE 0 END AS cnt,
         CASE WHEN g IS NOT NULL THEN g END AS yg12,
         1.0 AS wg12,
         CASE WHEN l IS NOT NULL THEN l END AS yl12,
         1.0 AS wl12,
         CASE WHEN g IS NOT NULL THEN g END AS yg36,
         1.0 AS wg36,
         CASE WHEN l IS NOT NULL THEN l END AS yl36,
         1.0 AS wl36,
         CASE WHEN g IS NOT NULL THEN g END AS yg60,
         1.0 AS wg60,
         CASE WHEN l IS NOT NULL THEN l END AS yl60,
         1.0 AS wl60
  FROM x WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.open_time, n.close, n.rn, r.cnt + CASE WHEN n.g IS NOT NULL THEN 1 ELSE 0 END AS cnt,
         CASE WHEN n.g IS NULL THEN r.yg12 WHEN r.yg12 IS NULL THEN n.g WHEN r.yg12 = n.g THEN r.yg12 ELSE ((CASE WHEN r.yg12 IS NOT NULL THEN r.wg12 * (1 - (1.0 / 12)) END) * r.yg12 + (1.0 / 12) * n.g) / ((CASE WHEN r.yg12 IS NOT NULL THEN r.wg12 * (1 - (1.0 / 12)) END) + (1.0 / 12)) END AS yg12,
         CASE WHEN r.yg12 IS NULL THEN 1.0 WHEN n.g IS NULL THEN (CASE WHEN r.yg12 IS NOT NULL THEN r.wg12 * (1 - (1.0 / 12)) END) ELSE 1.0 END AS wg12,
         CASE WHEN n.l IS NULL THEN r.yl12 WHEN r.yl12 IS NULL THEN n.l WHEN r.yl12 = n.l THEN r.yl12 ELSE ((CASE WHEN r.yl12 IS NOT NULL THEN r.wl12 * (1 - (1.0 / 12)) END) * r.yl12 + (1.0 / 12) * n.l) / ((CASE WHEN r.yl12 IS NOT NULL THEN r.wl12 * (1 - (1.0 / 12)) END) + (1.0 / 12)) END AS yl12,
         CASE WHEN r.yl12 IS NULL THEN 1.0 WHEN n.l IS NULL THEN (CASE WHEN r.yl12 IS NOT NULL THEN r.wl12 * (1 - (1.0 / 12)) END) ELSE 1.0 END AS wl12,
         CASE WHEN n.g IS NULL THEN r.yg36 WHEN r.yg36 IS NULL THEN n.g WHEN r.yg36 = n.g THEN r.yg36 ELSE ((CASE WHEN r.yg36 IS NOT NULL THEN r.wg36 * (1 - (1.0 / 36)) END) * r.yg36 + (1.0 / 36) * n.g) / ((CASE WHEN r.yg36 IS NOT NULL THEN r.wg36 * (1 - (1.0 / 36)) END) + (1.0 / 36)) END AS yg36,
         CASE WHEN r.yg36 IS NULL THEN 1.0 WHEN n.g IS NULL THEN (CASE WHEN r.yg36 IS NOT NULL THEN r.wg36 * (1 - (1.0 / 36)) END) ELSE 1.0 END AS wg36,
         CASE WHEN n.l IS NULL THEN r.yl36 WHEN r.yl36 IS NULL THEN n.l WHEN r.yl36 = n.l THEN r.yl36 ELSE ((CASE WHEN r.yl36 IS NOT NULL THEN r.wl36 * (1 - (1.0 / 36)) END) * r.yl36 + (1.0 / 36) * n.l) / ((CASE WHEN r.yl36 IS NOT NULL THEN r.wl36 * (1 - (1.0 / 36)) END) + (1.0 / 36)) END AS yl36,
         CASE WHEN r.yl36 IS NULL THEN 1.0 WHEN n.l IS NULL THEN (CASE WHEN r.yl36 IS NOT NULL THEN r.wl36 * (1 - (1.0 / 36)) END) ELSE 1.0 END AS wl36,
         CASE WHEN n.g IS NULL THEN r.yg60 WHEN r.yg60 IS NULL THEN n.g WHEN r.yg60 = n.g THEN r.yg60 ELSE ((CASE WHEN r.yg60 IS NOT NULL THEN r.wg60 * (1 - (1.0 / 60)) END) * r.yg60 + (1.0 / 60) * n.g) / ((CASE WHEN r.yg60 IS NOT NULL THEN r.wg60 * (1 - (1.0 / 60)) END) + (1.0 / 60)) END AS yg60,
         CASE WHEN r.yg60 IS NULL THEN 1.0 WHEN n.g IS NULL THEN (CASE WHEN r.yg60 IS NOT NULL THEN r.wg60 * (1 - (1.0 / 60)) END) ELSE 1.0 END AS wg60,
         CASE WHEN n.l IS NULL THEN r.yl60 WHEN r.yl60 IS NULL THEN n.l WHEN r.yl60 = n.l THEN r.yl60 ELSE ((CASE WHEN r.yl60 IS NOT NULL THEN r.wl60 * (1 - (1.0 / 60)) END) * r.yl60 + (1.0 / 60) * n.l) / ((CASE WHEN r.yl60 IS NOT NULL THEN r.wl60 * (1 - (1.0 / 60)) END) + (1.0 / 60)) END AS yl60,
         CASE WHEN r.yl60 IS NULL THEN 1.0 WHEN n.l IS NULL THEN (CASE WHEN r.yl60 IS NOT NULL THEN r.wl60 * (1 - (1.0 / 60)) END) ELSE 1.0 END AS wl60
  FROM r JOIN x n ON n.symbol = r.symbol AND n.rn = r.rn + 1
)
SELECT symbol, open_time, close,
       CASE WHEN cnt < 12 THEN NULL WHEN yl12 = 0 THEN CASE WHEN yg12 > 0 THEN 100.0 END ELSE 100.0 - 100.0 / (1.0 + yg12 / yl12) END AS rsi_12h,
       CASE WHEN cnt < 36 THEN NULL WHEN yl36 = 0 THEN CASE WHEN yg36 > 0 THEN 100.0 END ELSE 100.0 - 100.0 / (1.0 + yg36 / yl36) END AS rsi_36h,
       CASE WHEN cnt < 60 THEN NULL WHEN yl60 = 0 THEN CASE WHEN yg60 > 0 THEN 100.0 END ELSE 100.0 - 100.0 / (1.0 + yg60 / yl60) END AS rsi_60h
FROM r
