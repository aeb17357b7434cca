-- Per venue, symbol and local (UTC+8) day of funding time: entries, rated entries, mean, min, max, summed and latest rate.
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
         fetched_at, response_id, pos
  FROM items WHERE venue IN ('venue_a', 'venue_b')
),
clean AS (
  SELECT venue, symbol, funding_time, CASE WHEN isnan(rate) THEN NULL ELSE rate END AS funding_rate,
         fetched_at, response_id, pos
  FROM dec
),
h AS (
  SELECT venue, symbol, funding_time, funding_rate FROM clean WHERE venue = 'venue_a'
  UNION ALL
  SELECT venue, symbol, funding_time, funding_rate
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, funding_time ORDER BY fetched_at, response_id, pos) AS rn
        FROM clean WHERE venue = 'venue_b')
  WHERE rn = 1
)
SELECT venue, symbol, CAST(timezone('UTC', funding_time) + INTERVAL 8 HOUR AS DATE) AS date,
       count(*) AS entries, count(funding_rate) AS rates, avg(funding_rate) AS mean_rate,
       min(funding_rate) AS min_rate, max(funding_rate) AS max_rate, sum(funding_rate) AS total_rate,
       arg_max(funding_rate, {'t': funding_time, 'r': funding_rate}) FILTER (WHERE funding_rate IS NOT NULL) AS last_rate
FROM h
GROUP BY venue, symbol, date
