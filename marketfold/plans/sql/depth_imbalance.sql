-- Best bid and ask, spread, mid price and bid/ask quantity imbalance within 10 levels per order-book snapshot.
WITH snaps AS (
  SELECT symbol, fetched_at AS snapshot_time, payload,
         TRY_CAST(trim(json_extract_string(payload, '$.lastUpdateId')) AS BIGINT) AS last_update_id
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY response_id) AS rn
        FROM market_responses WHERE endpoint = 'depth')
  WHERE rn = 1 AND json_valid(payload)
),
lv AS (
  SELECT s.symbol, s.snapshot_time, s.last_update_id, sd.side, j.pos + 1 AS level,
         TRY_CAST(trim(json_extract_string(s.payload, '$.' || sd.side || 's[' || j.pos || '][0]')) AS DECIMAL(18,8)) AS price,
         TRY_CAST(trim(json_extract_string(s.payload, '$.' || sd.side || 's[' || j.pos || '][1]')) AS DECIMAL(26,8)) AS qty
  FROM snaps s
  CROSS JOIN (VALUES ('bid'), ('ask')) sd(side)
  CROSS JOIN LATERAL range(CAST(coalesce(json_array_length(s.payload, '$.' || sd.side || 's'), 0) AS BIGINT)) j(pos)
),
g AS (
  SELECT symbol, snapshot_time, max(last_update_id) AS last_update_id,
         max(CASE WHEN side = 'bid' AND level = 1 THEN price END) AS best_bid,
         max(CASE WHEN side = 'ask' AND level = 1 THEN price END) AS best_ask,
         CAST(coalesce(sum(CASE WHEN side = 'bid' THEN qty END), 0) AS DECIMAL(26,8)) AS bid_qty,
         CAST(coalesce(sum(CASE WHEN side = 'ask' THEN qty END), 0) AS DECIMAL(26,8)) AS ask_qty
  FROM lv WHERE level <= 10
  GROUP BY symbol, snapshot_time
)
SELECT symbol, snapshot_time, last_update_id, best_bid, best_ask,
       CAST(best_ask - best_bid AS DECIMAL(19,8)) AS spread,
       CAST((best_bid + best_ask) * CAST(0.5 AS DECIMAL(1,1)) AS DECIMAL(20,9)) AS mid_price,
       bid_qty, ask_qty,
       CASE WHEN CAST(bid_qty AS DOUBLE) + CAST(ask_qty AS DOUBLE) <> 0
            THEN (CAST(bid_qty AS DOUBLE) - CAST(ask_qty AS DOUBLE)) / (CAST(bid_qty AS DOUBLE) + CAST(ask_qty AS DOUBLE))
       END AS imbalance
FROM g
