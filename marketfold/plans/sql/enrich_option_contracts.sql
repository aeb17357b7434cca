-- Underlying, expiry, strike and call/put of every listed contract.
WITH lr AS (
  SELECT *, CAST(timezone('UTC', fetched_at) + INTERVAL 8 HOUR AS DATE) AS d FROM listing_responses
),
cur_latest AS (
  SELECT * FROM lr WHERE kind = 'option_listing' AND d = (SELECT max(d) FROM lr WHERE kind = 'option_listing')
),
cur AS (
  SELECT DISTINCT trim(json_extract_string(c.payload, '$.optionSymbols[' || j.pos || '].symbol')) AS symbol
  FROM cur_latest c, range(CAST(coalesce(json_array_length(c.payload, '$.optionSymbols'), 0) AS BIGINT)) j(pos)
),
ex_items AS (
  SELECT r.fetched_at, r.response_id, j.pos,
         json_extract_string(r.payload, '$[' || j.pos || '].symbol') AS symbol,
         TRY_CAST(json_extract_string(r.payload, '$[' || j.pos || '].expiryDate') AS BIGINT) AS e
  FROM listing_responses r, range(CAST(coalesce(json_array_length(r.payload), 0) AS BIGINT)) j(pos)
  WHERE r.kind = 'exercise' AND json_valid(r.payload) AND json_type(r.payload) = 'ARRAY'
),
ex AS (
  SELECT symbol, CAST(make_timestamp(e * 1000) + INTERVAL 8 HOUR AS DATE) AS exercise_expiry_date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
        FROM ex_items WHERE symbol IS NOT NULL)
  WHERE rn = 1
),
listings AS (
  SELECT symbol, 1 AS is_history, exercise_expiry_date FROM ex
  UNION ALL
  SELECT symbol, 0 AS is_history, CAST(NULL AS DATE) AS exercise_expiry_date FROM cur
  WHERE symbol IS NOT NULL AND symbol <> '' AND symbol NOT IN (SELECT symbol FROM ex)
),
starts AS (
  SELECT symbol, is_history, exercise_expiry_date AS d,
         CAST(last_day(exercise_expiry_date) AS DATE)
           - CAST((dayofweek(last_day(exercise_expiry_date)) - 5 + 7) % 7 AS INTEGER) AS last_fri
  FROM listings
),
dated AS (
  SELECT symbol, is_history, d AS exercise_expiry_date,
         CASE
           WHEN d IS NULL THEN CAST(NULL AS DATE)
           WHEN d = last_fri AND month(d) IN (3, 6, 9, 12) THEN CAST(date_trunc('month', d - INTERVAL 3 MONTH) AS DATE)
           WHEN d = last_fri THEN CAST(date_trunc('month', d - INTERVAL 1 MONTH) AS DATE)
           WHEN dayofweek(d) = 5 THEN CAST(d - INTERVAL 11 DAY AS DATE)
           ELSE CAST(d - INTERVAL 7 DAY AS DATE)
         END AS start_download_date
  FROM starts
)
SELECT symbol,
       CASE WHEN split_part(symbol, '-', 1) = 'BNB' THEN 'BNBUSDT' ELSE nullif(split_part(symbol, '-', 1), '') END AS underlying,
       CASE WHEN regexp_matches(split_part(symbol, '-', 2), '^\d{6}$')
            THEN CAST(try_strptime('20' || split_part(symbol, '-', 2), '%Y%m%d') AS DATE) END AS expiry,
       TRY_CAST(trim(nullif(split_part(symbol, '-', 3), '')) AS DECIMAL(20,8)) AS strike,
       CASE WHEN split_part(symbol, '-', 4) IN ('C', 'P') THEN split_part(symbol, '-', 4) END AS option_type
FROM (SELECT DISTINCT symbol FROM listings)
