-- Change of each location's window mean against its report row 120 rows earlier.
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
)
SELECT location, datetime,
       CAST(CAST(micro AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6)) AS avg_temperature,
       CAST(CAST(micro - lag(micro, 120) OVER (PARTITION BY location ORDER BY datetime) AS DECIMAL(38,0))
            * 0.000001 AS DECIMAL(17,6)) AS temperature_change
FROM report
