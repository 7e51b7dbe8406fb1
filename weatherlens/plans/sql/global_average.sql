-- Per window start: unweighted mean of the location means, half-up to 10 places.
WITH obs AS (
  SELECT name AS location,
         to_timestamp((epoch_us(datetime) // 60000000) * 60) AS datetime, temp
  FROM observations WHERE datetime IS NOT NULL
), stats AS (
  SELECT location, datetime, CAST(sum(temp) * 100 AS HUGEINT) AS cents, count(temp) AS n
  FROM obs GROUP BY ALL
), report AS (
  SELECT location, datetime,
         CASE WHEN cents >= 0 THEN (2 * cents * 10000 + n) // (2 * n)
              ELSE -((2 * (-cents) * 10000 + n) // (2 * n)) END AS micro
  FROM stats
), windows AS (
  SELECT datetime, sum(micro) AS total, count(micro) AS k, count(*) AS locations
  FROM report GROUP BY datetime
)
SELECT datetime,
       CAST(CAST(CASE WHEN total >= 0 THEN (2 * total * 10000 + k) // (2 * k)
                      ELSE -((2 * (-total) * 10000 + k) // (2 * k)) END AS DECIMAL(38,0)) * 0.0000000001
            AS DECIMAL(20,10)) AS avg_global_temperature,
       locations
FROM windows
