-- Nearest as-of, ties to the lower ID; only probes with a forward match.
WITH t AS (
  SELECT symbol, trade_id, trade_time, price, qty, quote_qty, is_buyer_maker, is_best_match, fetched_at,
         CAST(timezone('UTC', trade_time) + INTERVAL 8 HOUR AS DATE) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn
        FROM spot_trades)
  WHERE rn = 1
),
fw AS (SELECT p.probe_id FROM probes p WHERE EXISTS (
         SELECT 1 FROM t WHERE t.symbol = p.symbol AND t.trade_time >= p.target_time)),
best AS (
  SELECT p.probe_id,
         first(t.trade_id ORDER BY abs(epoch_us(t.trade_time) - epoch_us(p.target_time)), t.trade_id) AS trade_id,
         first((epoch_us(t.trade_time) - epoch_us(p.target_time)) // 1000
               ORDER BY abs(epoch_us(t.trade_time) - epoch_us(p.target_time)), t.trade_id) AS diff_ms
  FROM probes p JOIN fw USING (probe_id) JOIN t ON t.symbol = p.symbol
  GROUP BY p.probe_id
)
SELECT p.probe_id, p.symbol, p.target_time, best.trade_id, best.diff_ms
FROM probes p LEFT JOIN best USING (probe_id)
