-- Runs of successive trades (per symbol, in trade_id order) with equal time, price and side, from the deduplicated trades.
WITH t AS (
  SELECT symbol, trade_id, trade_time, price, qty, is_buyer_maker
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at, batch, pos) AS rn
        FROM spot_trades)
  WHERE rn = 1
),
flagged AS (
  SELECT *,
         CASE WHEN lag(trade_id) OVER w IS NULL THEN 1
              WHEN lag(trade_time) OVER w IS NOT DISTINCT FROM trade_time
               AND lag(price) OVER w IS NOT DISTINCT FROM price
               AND lag(is_buyer_maker) OVER w IS NOT DISTINCT FROM is_buyer_maker THEN 0
              ELSE 1 END AS starts
  FROM t WINDOW w AS (PARTITION BY symbol ORDER BY trade_id)
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY symbol ORDER BY trade_id ROWS UNBOUNDED PRECEDING) AS run_no FROM flagged
)
SELECT symbol, CAST(run_no AS BIGINT) AS run_no, min(trade_id) AS first_trade_id, max(trade_id) AS last_trade_id,
       timezone('UTC', any_value(trade_time)) AS trade_time, any_value(price) AS price,
       CAST(sum(qty) AS DECIMAL(26,8)) AS qty, any_value(is_buyer_maker) AS is_buyer_maker, count(*) AS trades
FROM runs GROUP BY symbol, run_no
