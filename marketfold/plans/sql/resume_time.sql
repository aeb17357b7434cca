-- Per bar series (spot 1h, 1m, 15m, 1d and perp 1h) and symbol, the latest closed stored bar and the next
-- download start one interval later; per symbol for trades, the latest trade time.
WITH series(market, interval, secs) AS (
  VALUES ('spot', '1h', 3600), ('spot', '1m', 60), ('spot', '15m', 900), ('spot', '1d', 86400), ('perp', '1h', 3600)
),
items AS (
  SELECT r.market, r.interval, s.secs, r.symbol, r.fetched_at,
         json_extract(r.payload, '$[' || j.pos || ']') AS it
  FROM kline_responses r
  JOIN series s ON r.market = s.market AND r.interval = s.interval,
  range(CAST(coalesce(json_array_length(r.payload), 0) AS BIGINT)) j(pos)
  WHERE json_valid(r.payload) AND json_type(r.payload) = 'ARRAY'
),
bars AS (
  SELECT market, interval, secs, symbol, fetched_at,
         make_timestamp(TRY_CAST(json_extract_string(it, '$[0]') AS BIGINT) * 1000) AS open_time
  FROM items
),
last_bars AS (
  SELECT market, interval, symbol, max(open_time) AS last_time, any_value(secs) AS secs
  FROM bars
  WHERE open_time IS NOT NULL
    AND make_timestamp(epoch_us(open_time) + CAST(secs AS BIGINT) * 1000000) <= timezone('UTC', fetched_at)
  GROUP BY market, interval, symbol
)
SELECT market, interval, symbol, timezone('UTC', last_time) AS last_time,
       timezone('UTC', make_timestamp(epoch_us(last_time) + CAST(secs AS BIGINT) * 1000000)) AS resume_at
FROM last_bars
UNION ALL
SELECT 'spot', 'trade', symbol, max(trade_time), max(trade_time) FROM spot_trades GROUP BY symbol
