-- Trades per symbol in the 24 hours up to 2025-11-09 00:00 UTC.
WITH t AS (
  SELECT symbol, trade_id, trade_time, price, qty, quote_qty, is_buyer_maker, is_best_match, fetched_at,
         CAST(timezone('UTC', trade_time) + INTERVAL 8 HOUR AS DATE) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn
        FROM spot_trades)
  WHERE rn = 1
)
SELECT symbol,
       count(*) FILTER (WHERE trade_time > TIMESTAMPTZ '2025-11-08 00:00:00+00'
                          AND trade_time <= TIMESTAMPTZ '2025-11-09 00:00:00+00') AS trades
FROM t GROUP BY symbol
