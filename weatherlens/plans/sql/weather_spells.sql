-- Runs of consecutive polls with the same condition, per city id.
WITH polls AS (
  SELECT id, datetime, min(weather_main) AS weather_main
  FROM observations
  WHERE id IS NOT NULL AND datetime IS NOT NULL AND weather_main IS NOT NULL
  GROUP BY id, datetime
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY datetime)
          - row_number() OVER (PARTITION BY id, weather_main ORDER BY datetime) AS run
  FROM polls
)
SELECT id, min(datetime) AS spell_start, max(datetime) AS spell_end, weather_main, count(*) AS polls,
       (epoch_us(max(datetime)) - epoch_us(min(datetime))) / 1000000.0 AS seconds
FROM numbered
GROUP BY id, weather_main, run
