-- Daily RSI at 6, 12, 14 and 24 by the row-by-row recursion.
WITH RECURSIVE bars AS (
  WITH items AS (
    SELECT r.symbol, r.fetched_at, r.response_id, j.pos,
           json_extract(r.payload, '$[' || j.pos || ']') AS it
    FROM kline_responses r, range(CAST(coalesce(json_array_length(r.payload), 0) AS BIGINT)) j(pos)
    WHERE r.market = 'spot' AND r.interval = '1d' AND json_valid(r.payload) AND json_type(r.payload) = 'ARRAY'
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
    WHERE open_time IS NOT NULL AND open_time + INTERVAL 1 DAY <= timezone('UTC', fetched_at)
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
         CASE WHEN g IS NOT NULL THEN g END AS yg6,
         1.0 AS wg6,
         CASE WHEN l IS NOT NULL THEN l END AS yl6,
         1.0 AS wl6,
         CASE WHEN g IS NOT NULL THEN g END AS yg12,
         1.0 AS wg12,
         CASE WHEN l IS NOT NULL THEN l END AS yl12,
         1.0 AS wl12,
         CASE WHEN g IS NOT NULL THEN g END AS yg14,
         1.0 AS wg14,
         CASE WHEN l IS NOT NULL THEN l END AS yl14,
         1.0 AS wl14,
         CASE WHEN g IS NOT NULL THEN g END AS yg24,
         1.0 AS wg24,
         CASE WHEN l IS NOT NULL THEN l END AS yl24,
         1.0 AS wl24
  FROM x WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.open_time, n.close, n.rn, r.cnt + CASE WHEN n.g IS NOT NULL THEN 1 ELSE 0 END AS cnt,
         CASE WHEN n.g IS NULL THEN r.yg6 WHEN r.yg6 IS NULL THEN n.g WHEN r.yg6 = n.g THEN r.yg6 ELSE ((CASE WHEN r.yg6 IS NOT NULL THEN r.wg6 * (1 - (1.0 / 6)) END) * r.yg6 + (1.0 / 6) * n.g) / ((CASE WHEN r.yg6 IS NOT NULL THEN r.wg6 * (1 - (1.0 / 6)) END) + (1.0 / 6)) END AS yg6,
         CASE WHEN r.yg6 IS NULL THEN 1.0 WHEN n.g IS NULL THEN (CASE WHEN r.yg6 IS NOT NULL THEN r.wg6 * (1 - (1.0 / 6)) END) ELSE 1.0 END AS wg6,
         CASE WHEN n.l IS NULL THEN r.yl6 WHEN r.yl6 IS NULL THEN n.l WHEN r.yl6 = n.l THEN r.yl6 ELSE ((CASE WHEN r.yl6 IS NOT NULL THEN r.wl6 * (1 - (1.0 / 6)) END) * r.yl6 + (1.0 / 6) * n.l) / ((CASE WHEN r.yl6 IS NOT NULL THEN r.wl6 * (1 - (1.0 / 6)) END) + (1.0 / 6)) END AS yl6,
         CASE WHEN r.yl6 IS NULL THEN 1.0 WHEN n.l IS NULL THEN (CASE WHEN r.yl6 IS NOT NULL THEN r.wl6 * (1 - (1.0 / 6)) END) ELSE 1.0 END AS wl6,
         CASE WHEN n.g IS NULL THEN r.yg12 WHEN r.yg12 IS NULL THEN n.g WHEN r.yg12 = n.g THEN r.yg12 ELSE ((CASE WHEN r.yg12 IS NOT NULL THEN r.wg12 * (1 - (1.0 / 12)) END) * r.yg12 + (1.0 / 12) * n.g) / ((CASE WHEN r.yg12 IS NOT NULL THEN r.wg12 * (1 - (1.0 / 12)) END) + (1.0 / 12)) END AS yg12,
         CASE WHEN r.yg12 IS NULL THEN 1.0 WHEN n.g IS NULL THEN (CASE WHEN r.yg12 IS NOT NULL THEN r.wg12 * (1 - (1.0 / 12)) END) ELSE 1.0 END AS wg12,
         CASE WHEN n.l IS NULL THEN r.yl12 WHEN r.yl12 IS NULL THEN n.l WHEN r.yl12 = n.l THEN r.yl12 ELSE ((CASE WHEN r.yl12 IS NOT NULL THEN r.wl12 * (1 - (1.0 / 12)) END) * r.yl12 + (1.0 / 12) * n.l) / ((CASE WHEN r.yl12 IS NOT NULL THEN r.wl12 * (1 - (1.0 / 12)) END) + (1.0 / 12)) END AS yl12,
         CASE WHEN r.yl12 IS NULL THEN 1.0 WHEN n.l IS NULL THEN (CASE WHEN r.yl12 IS NOT NULL THEN r.wl12 * (1 - (1.0 / 12)) END) ELSE 1.0 END AS wl12,
         CASE WHEN n.g IS NULL THEN r.yg14 WHEN r.yg14 IS NULL THEN n.g WHEN r.yg14 = n.g THEN r.yg14 ELSE ((CASE WHEN r.yg14 IS NOT NULL THEN r.wg14 * (1 - (1.0 / 14)) END) * r.yg14 + (1.0 / 14) * n.g) / ((CASE WHEN r.yg14 IS NOT NULL THEN r.wg14 * (1 - (1.0 / 14)) END) + (1.0 / 14)) END AS yg14,
         CASE WHEN r.yg14 IS NULL THEN 1.0 WHEN n.g IS NULL THEN (CASE WHEN r.yg14 IS NOT NULL THEN r.wg14 * (1 - (1.0 / 14)) END) ELSE 1.0 END AS wg14,
         CASE WHEN n.l IS NULL THEN r.yl14 WHEN r.yl14 IS NULL THEN n.l WHEN r.yl14 = n.l THEN r.yl14 ELSE ((CASE WHEN r.yl14 IS NOT NULL THEN r.wl14 * (1 - (1.0 / 14)) END) * r.yl14 + (1.0 / 14) * n.l) / ((CASE WHEN r.yl14 IS NOT NULL THEN r.wl14 * (1 - (1.0 / 14)) END) + (1.0 / 14)) END AS yl14,
         CASE WHEN r.yl14 IS NULL THEN 1.0 WHEN n.l IS NULL THEN (CASE WHEN r.yl14 IS NOT NULL THEN r.wl14 * (1 - (1.0 / 14)) END) ELSE 1.0 END AS wl14,
         CASE WHEN n.g IS NULL THEN r.yg24 WHEN r.yg24 IS NULL THEN n.g WHEN r.yg24 = n.g THEN r.yg24 ELSE ((CASE WHEN r.yg24 IS NOT NULL THEN r.wg24 * (1 - (1.0 / 24)) END) * r.yg24 + (1.0 / 24) * n.g) / ((CASE WHEN r.yg24 IS NOT NULL THEN r.wg24 * (1 - (1.0 / 24)) END) + (1.0 / 24)) END AS yg24,
         CASE WHEN r.yg24 IS NULL THEN 1.0 WHEN n.g IS NULL THEN (CASE WHEN r.yg24 IS NOT NULL THEN r.wg24 * (1 - (1.0 / 24)) END) ELSE 1.0 END AS wg24,
         CASE WHEN n.l IS NULL THEN r.yl24 WHEN r.yl24 IS NULL THEN n.l WHEN r.yl24 = n.l THEN r.yl24 ELSE ((CASE WHEN r.yl24 IS NOT NULL THEN r.wl24 * (1 - (1.0 / 24)) END) * r.yl24 + (1.0 / 24) * n.l) / ((CASE WHEN r.yl24 IS NOT NULL THEN r.wl24 * (1 - (1.0 / 24)) END) + (1.0 / 24)) END AS yl24,
         CASE WHEN r.yl24 IS NULL THEN 1.0 WHEN n.l IS NULL THEN (CASE WHEN r.yl24 IS NOT NULL THEN r.wl24 * (1 - (1.0 / 24)) END) ELSE 1.0 END AS wl24
  FROM r JOIN x n ON n.symbol = r.symbol AND n.rn = r.rn + 1
)
SELECT symbol, open_time, close,
       CASE WHEN cnt < 6 THEN NULL WHEN yl6 = 0 THEN CASE WHEN yg6 > 0 THEN 100.0 END ELSE 100.0 - 100.0 / (1.0 + yg6 / yl6) END AS rsi_6d,
       CASE WHEN cnt < 12 THEN NULL WHEN yl12 = 0 THEN CASE WHEN yg12 > 0 THEN 100.0 END ELSE 100.0 - 100.0 / (1.0 + yg12 / yl12) END AS rsi_12d,
       CASE WHEN cnt < 14 THEN NULL WHEN yl14 = 0 THEN CASE WHEN yg14 > 0 THEN 100.0 END ELSE 100.0 - 100.0 / (1.0 + yg14 / yl14) END AS rsi_14d,
       CASE WHEN cnt < 24 THEN NULL WHEN yl24 = 0 THEN CASE WHEN yg24 > 0 THEN 100.0 END ELSE 100.0 - 100.0 / (1.0 + yg24 / yl24) END AS rsi_24d
FROM r
