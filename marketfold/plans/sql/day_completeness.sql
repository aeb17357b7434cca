-- A local day is complete from second 00:00:00 to 23:59:59.
WITH t AS (
  SELECT symbol, trade_id, trade_time, price, qty, quote_qty, is_buyer_maker, is_best_match, fetched_at,
         CAST(timezone('UTC', trade_time) + INTERVAL 8 HOUR AS DATE) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn
        FROM spot_trades)
  WHERE rn = 1
)
SELECT symbol, date, count(*) AS rows, min(trade_time) AS first_time, max(trade_time) AS last_time,
       strftime(timezone('UTC', min(trade_time)) + INTERVAL 8 HOUR, '%H:%M:%S') = '00:00:00'
       AND strftime(timezone('UTC', max(trade_time)) + INTERVAL 8 HOUR, '%H:%M:%S') = '23:59:59' AS complete
FROM t GROUP BY symbol, date
