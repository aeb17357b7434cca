-- Local date, millisecond text and compact stamps.
WITH t AS (
  SELECT symbol, trade_id, trade_time, price, qty, quote_qty, is_buyer_maker, is_best_match, fetched_at,
         CAST(timezone('UTC', trade_time) + INTERVAL 8 HOUR AS DATE) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn
        FROM spot_trades)
  WHERE rn = 1
)
SELECT symbol, trade_id, date AS local_date,
       strftime(timezone('UTC', trade_time) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S.%g') AS local_text,
       strftime(timezone('UTC', trade_time) + INTERVAL 8 HOUR, '%Y%m%d_%H%M%S') AS stamp,
       strftime(timezone('UTC', trade_time) + INTERVAL 8 HOUR, '%Y%m%d_%H%M%S%g') AS stamp_ms
FROM t
