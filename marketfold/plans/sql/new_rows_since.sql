-- Incoming trades beyond each symbol's highest stored ID, first copy winning.
WITH stored AS (SELECT * FROM spot_trades WHERE fetched_at < TIMESTAMPTZ '2025-11-05 00:00:00+00'),
incoming AS (SELECT * FROM spot_trades WHERE fetched_at >= TIMESTAMPTZ '2025-11-05 00:00:00+00'),
ids AS (SELECT symbol, max(trade_id) AS max_id FROM stored GROUP BY symbol),
fresh AS (
  SELECT i.*, ids.max_id FROM incoming i LEFT JOIN ids USING (symbol)
  WHERE ids.max_id IS NULL OR i.trade_id > ids.max_id
)
SELECT symbol, trade_id, trade_time, price, qty, quote_qty, is_buyer_maker, is_best_match, fetched_at, max_id
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn FROM fresh)
WHERE rn = 1
