-- UTC-aligned OHLCV bars at 1m, 15m, 1h and 1d from the deduplicated trades.
WITH t AS (
  SELECT symbol, trade_id, trade_time, price, qty, quote_qty, is_buyer_maker, is_best_match, fetched_at,
         CAST(timezone('UTC', trade_time) + INTERVAL 8 HOUR AS DATE) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn
        FROM spot_trades)
  WHERE rn = 1
),
iv(interval, secs) AS (VALUES ('1m', 60), ('15m', 900), ('1h', 3600), ('1d', 86400)),
b AS (
  SELECT t.*, iv.interval,
         make_timestamp(epoch_us(trade_time) - epoch_us(trade_time) % (CAST(iv.secs AS BIGINT) * 1000000)) AS open_time
  FROM t CROSS JOIN iv WHERE price IS NOT NULL
)
SELECT symbol, interval, timezone('UTC', open_time) AS open_time,
       arg_min(price, trade_id) AS open, max(price) AS high, min(price) AS low, arg_max(price, trade_id) AS close,
       sum(qty) AS volume, sum(quote_qty) AS quote_volume, count(*) AS trade_count,
       sum(CASE WHEN is_buyer_maker = false THEN qty ELSE 0 END) AS taker_buy_volume,
       sum(CASE WHEN is_buyer_maker = false THEN quote_qty ELSE 0 END) AS taker_buy_quote_volume,
       min(trade_id) AS first_trade_id, max(trade_id) AS last_trade_id
FROM b GROUP BY symbol, interval, open_time
