-- Per UTC day, the ten names with the highest exact half-up mean temperature.
WITH daily AS (
  SELECT CAST(timezone('UTC', datetime) AS DATE) AS date, name AS location,
         CAST(sum(temp) * 100 AS HUGEINT) AS cents, count(temp) AS n
  FROM observations
  WHERE datetime IS NOT NULL AND name IS NOT NULL AND temp IS NOT NULL
  GROUP BY ALL
), avgs AS (
  SELECT date, location,
         CAST(CAST(CASE WHEN cents >= 0 THEN (2 * cents * 10000 + n) // (2 * n)
                        ELSE -((2 * (-cents) * 10000 + n) // (2 * n)) END AS DECIMAL(38,0)) * 0.000001
              AS DECIMAL(16,6)) AS avg_temperature
  FROM daily
), ranked AS (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY avg_temperature DESC, location) AS INTEGER) AS rank,
         location, avg_temperature
  FROM avgs
)
SELECT * FROM ranked WHERE rank <= 10
