-- Highest stored trade ID per symbol.
SELECT symbol, max(trade_id) AS max_id FROM spot_trades GROUP BY symbol
