-- Order-book snapshots unnested to one row per side and level (level <= 5000); a repeated snapshot keeps the lowest response.
WITH snaps AS (
  SELECT symbol, fetched_at AS snapshot_time, payload,
         TRY_CAST(trim(json_extract_string(payload, '$.lastUpdateId')) AS BIGINT) AS last_update_id
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY response_id) AS rn
        FROM market_responses WHERE endpoint = 'depth')
  WHERE rn = 1 AND json_valid(payload)
)
SELECT s.symbol, s.snapshot_time, sd.side, CAST(j.pos + 1 AS INTEGER) AS level,
       TRY_CAST(trim(json_extract_string(s.payload, '$.' || sd.side || 's[' || j.pos || '][0]')) AS DECIMAL(18,8)) AS price,
       TRY_CAST(trim(json_extract_string(s.payload, '$.' || sd.side || 's[' || j.pos || '][1]')) AS DECIMAL(26,8)) AS qty,
       s.last_update_id
FROM snaps s
CROSS JOIN (VALUES ('bid'), ('ask')) sd(side)
CROSS JOIN LATERAL range(CAST(coalesce(json_array_length(s.payload, '$.' || sd.side || 's'), 0) AS BIGINT)) j(pos)
WHERE j.pos + 1 <= 5000
