-- Responses of each listing kind fetched on that kind's latest local (UTC+8) date.
WITH d AS (
  SELECT response_id, kind, CAST(timezone('UTC', fetched_at) + INTERVAL 8 HOUR AS DATE) AS snapshot_date, fetched_at
  FROM listing_responses
)
SELECT response_id, kind, snapshot_date, fetched_at
FROM d WHERE snapshot_date = (SELECT max(snapshot_date) FROM d d2 WHERE d2.kind = d.kind)
