-- Forward as-of: first trade at or after each probe's target, lowest ID among ties.
WITH t AS (
  SELECT symbol, trade_id, trade_time, price, qty, quote_qty, is_buyer_maker, is_best_match, fetched_at,
         CAST(timezone('UTC', trade_time) + INTERVAL 8 HOUR AS DATE) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn
        FROM spot_trades)
  WHERE rn = 1
)
SELECT p.probe_id, p.symbol, p.target_time,
       first(t.trade_id ORDER BY t.trade_time, t.trade_id) AS trade_id,
       min(t.trade_time) AS trade_time
FROM probes p LEFT JOIN t ON t.symbol = p.symbol AND t.trade_time >= p.target_time
GROUP BY p.probe_id, p.symbol, p.target_time
