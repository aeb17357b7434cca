-- Missing head or tail against [2025-11-03 00:00, 2025-11-05 23:59:59.999] UTC.
WITH t AS (
  SELECT symbol, trade_id, trade_time, price, qty, quote_qty, is_buyer_maker, is_best_match, fetched_at,
         CAST(timezone('UTC', trade_time) + INTERVAL 8 HOUR AS DATE) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn
        FROM spot_trades)
  WHERE rn = 1
)
SELECT symbol, count(*) AS rows, min(trade_time) AS first_time, max(trade_time) AS last_time,
       min(trade_time) > TIMESTAMPTZ '2025-11-03 00:00:01+00' AS missing_head,
       max(trade_time) < TIMESTAMPTZ '2025-11-05 23:59:58.999+00' AS missing_tail
FROM t
WHERE trade_time BETWEEN TIMESTAMPTZ '2025-11-03 00:00:00+00' AND TIMESTAMPTZ '2025-11-05 23:59:59.999+00'
GROUP BY symbol
