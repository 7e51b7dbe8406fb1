-- Every well-formed JSON object body flattened into the observation row; datetime is the fetch time.
SELECT fetch_id, fetched_at AS datetime,
       TRY_CAST(payload->>'$.coord.lon' AS DECIMAL(9,4)) AS lon,
       TRY_CAST(payload->>'$.coord.lat' AS DECIMAL(9,4)) AS lat,
       TRY_CAST(payload->>'$.weather[0].id' AS INTEGER) AS weather_id,
       payload->>'$.weather[0].main' AS weather_main,
       payload->>'$.weather[0].description' AS description,
       payload->>'$.weather[0].icon' AS icon,
       payload->>'$.base' AS base,
       TRY_CAST(payload->>'$.main.temp' AS DECIMAL(10,2)) AS temp,
       TRY_CAST(payload->>'$.main.pressure' AS DECIMAL(10,2)) AS pressure,
       TRY_CAST(payload->>'$.main.humidity' AS DECIMAL(10,2)) AS humidity,
       TRY_CAST(payload->>'$.main.temp_min' AS DECIMAL(10,2)) AS temp_min,
       TRY_CAST(payload->>'$.main.temp_max' AS DECIMAL(10,2)) AS temp_max,
       TRY_CAST(payload->>'$.visibility' AS DECIMAL(10,2)) AS visibility,
       TRY_CAST(payload->>'$.wind.speed' AS DECIMAL(10,2)) AS wind_speed,
       TRY_CAST(payload->>'$.wind.deg' AS DECIMAL(10,2)) AS wind_deg,
       TRY_CAST(payload->>'$.clouds.all' AS DECIMAL(10,2)) AS clouds_all,
       TRY_CAST(payload->>'$.dt' AS BIGINT) AS dt,
       TRY_CAST(payload->>'$.sys.type' AS INTEGER) AS sys_type,
       TRY_CAST(payload->>'$.sys.id' AS INTEGER) AS sys_id,
       payload->>'$.sys.country' AS country,
       TRY_CAST(payload->>'$.sys.sunrise' AS BIGINT) AS sunrise,
       TRY_CAST(payload->>'$.sys.sunset' AS BIGINT) AS sunset,
       TRY_CAST(payload->>'$.id' AS BIGINT) AS id,
       payload->>'$.name' AS name,
       payload->>'$.cod' AS cod
FROM raw_responses
WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
