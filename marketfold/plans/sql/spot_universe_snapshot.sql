-- Listed USDT spot symbols per local date of the listing responses.
WITH r AS (
  SELECT CAST(timezone('UTC', fetched_at) + INTERVAL 8 HOUR AS DATE) AS snapshot_date, payload
  FROM listing_responses WHERE kind = 'spot_listing'
),
s AS (
  SELECT r.snapshot_date, json_extract_string(r.payload, '$.symbols[' || j.pos || '].symbol') AS symbol
  FROM r, range(CAST(coalesce(json_array_length(r.payload, '$.symbols'), 0) AS BIGINT)) j(pos)
)
SELECT DISTINCT snapshot_date, symbol FROM s
WHERE symbol LIKE '%USDT' AND symbol NOT LIKE '%:USDT'
