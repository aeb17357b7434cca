-- Rows, first and last time, and the span label per symbol.
WITH t AS (
  SELECT symbol, trade_id, trade_time, price, qty, quote_qty, is_buyer_maker, is_best_match, fetched_at,
         CAST(timezone('UTC', trade_time) + INTERVAL 8 HOUR AS DATE) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn
        FROM spot_trades)
  WHERE rn = 1
)
SELECT symbol, count(*) AS rows, min(trade_time) AS first_time, max(trade_time) AS last_time,
       symbol || '_historical_trades_' || strftime(timezone('UTC', min(trade_time)) + INTERVAL 8 HOUR, '%Y%m%d_%H%M%S')
       || '_to_' || strftime(timezone('UTC', max(trade_time)) + INTERVAL 8 HOUR, '%Y%m%d_%H%M%S') AS label
FROM t GROUP BY symbol
