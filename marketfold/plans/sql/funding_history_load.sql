-- Funding history of both venues: every venue_a item, and the first-arriving venue_b item per (symbol, funding_time).
WITH items AS (
  SELECT r.venue, r.fetched_at, r.response_id, j.pos,
         json_extract(r.payload, '$[' || j.pos || ']') AS it
  FROM funding_responses r, range(CAST(coalesce(json_array_length(r.payload), 0) AS BIGINT)) j(pos)
  WHERE json_valid(r.payload) AND json_type(r.payload) = 'ARRAY'
),
dec AS (
  SELECT venue,
         CASE WHEN venue = 'venue_a' THEN json_extract_string(it, '$.symbol') ELSE json_extract_string(it, '$.coin') END AS symbol,
         timezone('UTC', make_timestamp(TRY_CAST(trim(json_extract_string(it,
             CASE WHEN venue = 'venue_a' THEN '$.fundingTime' ELSE '$.time' END)) AS BIGINT) * 1000)) AS funding_time,
         TRY_CAST(trim(json_extract_string(it, '$.fundingRate')) AS DOUBLE) AS rate,
         CASE WHEN venue = 'venue_a' THEN TRY_CAST(trim(json_extract_string(it, '$.markPrice')) AS DOUBLE) END AS mark,
         CASE WHEN venue = 'venue_b' THEN TRY_CAST(trim(json_extract_string(it, '$.premium')) AS DOUBLE) END AS prem,
         fetched_at, response_id, pos
  FROM items WHERE venue IN ('venue_a', 'venue_b')
),
clean AS (
  SELECT venue, symbol, funding_time,
         CASE WHEN isnan(rate) THEN NULL ELSE rate END AS funding_rate,
         CASE WHEN isnan(mark) THEN NULL ELSE mark END AS mark_price,
         CASE WHEN isnan(prem) THEN NULL ELSE prem END AS premium,
         fetched_at, response_id, pos
  FROM dec
)
SELECT venue, symbol, funding_time, funding_rate, mark_price, premium FROM clean WHERE venue = 'venue_a'
UNION ALL
SELECT venue, symbol, funding_time, funding_rate, mark_price, premium
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, funding_time ORDER BY fetched_at, response_id, pos) AS rn
      FROM clean WHERE venue = 'venue_b')
WHERE rn = 1
