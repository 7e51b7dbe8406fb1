-- Per UTC hour of fetch: attempts, rejected attempts, failure rate and distinct request texts.
WITH c AS (
  SELECT query, fetched_at,
         CASE WHEN error IS NOT NULL OR payload IS NULL THEN 'fetch_failed'
              WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'malformed_json'
              WHEN TRY_CAST(payload->>'$.coord.lon' AS DECIMAL(9,4)) IS NULL
                OR TRY_CAST(payload->>'$.coord.lat' AS DECIMAL(9,4)) IS NULL
                OR TRY_CAST(payload->>'$.weather[0].id' AS INTEGER) IS NULL
                OR payload->>'$.weather[0].main' IS NULL
                OR payload->>'$.weather[0].description' IS NULL
                OR payload->>'$.weather[0].icon' IS NULL
                OR payload->>'$.base' IS NULL
                OR TRY_CAST(payload->>'$.main.temp' AS DECIMAL(10,2)) IS NULL
                OR TRY_CAST(payload->>'$.main.pressure' AS DECIMAL(10,2)) IS NULL
                OR TRY_CAST(payload->>'$.main.humidity' AS DECIMAL(10,2)) IS NULL
                OR TRY_CAST(payload->>'$.main.temp_min' AS DECIMAL(10,2)) IS NULL
                OR TRY_CAST(payload->>'$.main.temp_max' AS DECIMAL(10,2)) IS NULL
                OR TRY_CAST(payload->>'$.visibility' AS DECIMAL(10,2)) IS NULL
                OR TRY_CAST(payload->>'$.wind.speed' AS DECIMAL(10,2)) IS NULL
                OR TRY_CAST(payload->>'$.wind.deg' AS DECIMAL(10,2)) IS NULL
                OR TRY_CAST(payload->>'$.clouds.all' AS DECIMAL(10,2)) IS NULL
                OR TRY_CAST(payload->>'$.dt' AS BIGINT) IS NULL
                OR TRY_CAST(payload->>'$.sys.type' AS INTEGER) IS NULL
                OR TRY_CAST(payload->>'$.sys.id' AS INTEGER) IS NULL
                OR payload->>'$.sys.country' IS NULL
                OR TRY_CAST(payload->>'$.sys.sunrise' AS BIGINT) IS NULL
                OR TRY_CAST(payload->>'$.sys.sunset' AS BIGINT) IS NULL
                OR TRY_CAST(payload->>'$.id' AS BIGINT) IS NULL
                OR payload->>'$.name' IS NULL
                OR payload->>'$.cod' IS NULL THEN 'missing_field'
         END AS reason
  FROM raw_responses
)
SELECT to_timestamp((epoch_us(fetched_at) // 3600000000) * 3600) AS hour, count(*) AS attempts,
       count(*) FILTER (WHERE reason IS NOT NULL) AS failed,
       count(*) FILTER (WHERE reason IS NOT NULL) / count(*) AS failure_rate,
       count(DISTINCT query) AS requests
FROM c GROUP BY 1
