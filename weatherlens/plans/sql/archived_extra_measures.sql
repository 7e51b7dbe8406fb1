-- Measures kept in the body but not in the landing row, per well-formed JSON object body.
SELECT fetch_id,
       TRY_CAST(payload->>'$.id' AS BIGINT) AS id,
       fetched_at AS datetime,
       TRY_CAST(payload->>'$.main.feels_like' AS DECIMAL(10,2)) AS feels_like,
       TRY_CAST(payload->>'$.main.sea_level' AS DECIMAL(10,2)) AS sea_level,
       TRY_CAST(payload->>'$.main.grnd_level' AS DECIMAL(10,2)) AS grnd_level,
       TRY_CAST(payload->>'$.wind.gust' AS DECIMAL(10,2)) AS gust,
       TRY_CAST(payload->>'$.rain.1h' AS DECIMAL(10,2)) AS rain_1h,
       TRY_CAST(payload->>'$.snow.1h' AS DECIMAL(10,2)) AS snow_1h,
       TRY_CAST(payload->>'$.timezone' AS INTEGER) AS timezone
FROM raw_responses
WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
