-- Rows before and after deduplication per symbol.
SELECT symbol, count(*) AS rows_before, count(DISTINCT trade_id) AS rows_after,
       count(*) - count(DISTINCT trade_id) AS removed
FROM spot_trades GROUP BY symbol
