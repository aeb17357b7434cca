-- Trade ID jumps over 1000 per symbol, with the largest jump.
WITH t AS (
  SELECT symbol, trade_id, trade_time, price, qty, quote_qty, is_buyer_maker, is_best_match, fetched_at,
         CAST(timezone('UTC', trade_time) + INTERVAL 8 HOUR AS DATE) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn
        FROM spot_trades)
  WHERE rn = 1
),
g AS (SELECT symbol, lag(trade_id) OVER (PARTITION BY symbol ORDER BY trade_id) AS prev_id, trade_id FROM t),
d AS (SELECT symbol, prev_id, trade_id, trade_id - prev_id AS gap FROM g WHERE prev_id IS NOT NULL)
SELECT d.symbol, d.prev_id, d.trade_id, d.gap, m.largest_gap
FROM d JOIN (SELECT symbol, max(gap) AS largest_gap FROM d GROUP BY symbol) m USING (symbol)
WHERE d.gap > 1000
