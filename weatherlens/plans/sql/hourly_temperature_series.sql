-- Hourly mean temperature per city id; up to 24 missing hours are interpolated.
WITH hours AS (
  SELECT id, time_bucket(INTERVAL 1 HOUR, datetime, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour, count(*) AS polls,
         CAST(sum(temp) AS DOUBLE) / count(*) AS temperature
  FROM observations
  WHERE id IS NOT NULL AND datetime IS NOT NULL AND temp IS NOT NULL
  GROUP BY 1, 2
), spaced AS (
  SELECT *, lead(temperature) OVER w AS following, epoch_us(lead(hour) OVER w - hour) // 3600000000 AS steps
  FROM hours
  WINDOW w AS (PARTITION BY id ORDER BY hour)
)
SELECT id, hour, polls, temperature, false AS filled FROM hours
UNION ALL
SELECT id, hour + to_hours(step), 0, temperature + (following - temperature) * step / steps, true
FROM (SELECT *, unnest(range(1, steps)) AS step FROM spaced WHERE steps BETWEEN 2 AND 25)
