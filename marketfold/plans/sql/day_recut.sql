-- Trades recut into local days: per (symbol, trade_id) the copy with millisecond text first, then the first to
-- arrive; the time is re-read from the text as UTC+8 wall time, and texts that do not parse are dropped first.
WITH p AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(time_text), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
              THEN TRY_CAST(trim(time_text) AS TIMESTAMP) END AS wall,
         coalesce(regexp_matches(time_text, '[.][^.]{0,3}$'), false) AS has_millis
  FROM spot_trades
)
SELECT symbol, trade_id, timezone('UTC', wall - INTERVAL 8 HOUR) AS trade_time, price, qty, quote_qty,
       is_buyer_maker, is_best_match, fetched_at, CAST(wall AS DATE) AS date, time_text
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id
                                   ORDER BY has_millis DESC, fetched_at, batch, pos) AS rn
      FROM p WHERE wall IS NOT NULL)
WHERE rn = 1
