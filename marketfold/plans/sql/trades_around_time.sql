-- The 11 trades nearest each probe with a forward match, offsets in seconds.
WITH t AS (
  SELECT symbol, trade_id, trade_time, price, qty, quote_qty, is_buyer_maker, is_best_match, fetched_at,
         CAST(timezone('UTC', trade_time) + INTERVAL 8 HOUR AS DATE) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn
        FROM spot_trades)
  WHERE rn = 1
),
fw AS (SELECT p.* FROM probes p WHERE EXISTS (
         SELECT 1 FROM t WHERE t.symbol = p.symbol AND t.trade_time >= p.target_time)),
r AS (
  SELECT fw.probe_id, t.trade_id, t.trade_time, t.price, t.qty,
         epoch_us(t.trade_time) - epoch_us(fw.target_time) AS d,
         row_number() OVER (PARTITION BY fw.probe_id
                            ORDER BY abs(epoch_us(t.trade_time) - epoch_us(fw.target_time)), t.trade_id) AS rk
  FROM fw JOIN t ON t.symbol = fw.symbol
)
SELECT probe_id, trade_id, trade_time, price, qty,
       CAST(round_even(CAST(d AS DECIMAL(26,0)) * 0.000001, 2) AS DECIMAL(12,2)) AS offset_s
FROM r WHERE rk <= 11
