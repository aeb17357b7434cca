-- Volume-weighted average price per symbol and UTC-aligned bar (1m, 15m, 1h, 1d) from the deduplicated trades.
WITH t AS (
  SELECT symbol, trade_id, trade_time, price, qty, quote_qty
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn
        FROM spot_trades)
  WHERE rn = 1 AND price IS NOT NULL
),
iv(interval, secs) AS (VALUES ('1m', 60), ('15m', 900), ('1h', 3600), ('1d', 86400)),
b AS (
  SELECT t.*, iv.interval,
         make_timestamp(epoch_us(trade_time) - epoch_us(trade_time) % (CAST(iv.secs AS BIGINT) * 1000000)) AS open_time
  FROM t CROSS JOIN iv
),
g AS (
  SELECT symbol, interval, open_time, sum(qty) AS volume, sum(quote_qty) AS quote_volume, count(*) AS trade_count
  FROM b GROUP BY symbol, interval, open_time
)
SELECT symbol, interval, timezone('UTC', open_time) AS open_time,
       CAST(volume AS DECIMAL(26,8)) AS volume, CAST(quote_volume AS DECIMAL(26,8)) AS quote_volume, trade_count,
       CASE WHEN volume <> 0 THEN CAST(quote_volume AS DOUBLE) / CAST(volume AS DOUBLE) END AS vwap
FROM g
