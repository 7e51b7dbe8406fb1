-- Window report plus the cross-location mean of each window (half-up to 10
-- places) and the change against the location's report row 120 rows earlier.
WITH obs AS (
  SELECT name AS location,
         to_timestamp((epoch_us(datetime) // 60000000) * 60) AS datetime,
         temp, description
  FROM observations WHERE datetime IS NOT NULL
), stats AS (
  SELECT location, datetime,
         CAST(sum(temp) * 100 AS HUGEINT) AS cents, count(temp) AS n,
         max(temp) - min(temp) AS spread
  FROM obs GROUP BY ALL
), descs AS (
  SELECT location, datetime, description, count(*) AS c
  FROM obs WHERE description IS NOT NULL GROUP BY ALL
), modes AS (
  SELECT location, datetime, description AS "desc" FROM descs
  QUALIFY row_number() OVER (PARTITION BY location, datetime ORDER BY c DESC, description) = 1
), report AS (
  SELECT s.location, s.datetime,
         CASE WHEN cents >= 0 THEN (2 * cents * 10000 + n) // (2 * n)
              ELSE -((2 * (-cents) * 10000 + n) // (2 * n)) END AS micro,
         spread, m."desc"
  FROM stats s LEFT JOIN modes m
    ON s.location IS NOT DISTINCT FROM m.location AND s.datetime = m.datetime
), windows AS (
  SELECT datetime, sum(micro) AS total, count(micro) AS k FROM report GROUP BY datetime
)
SELECT r.location, r.datetime,
       CAST(CAST(micro AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6)) AS avg_temperature,
       CAST(spread AS DECIMAL(11,2)) AS temperature_diff,
       r."desc",
       CAST(CAST(CASE WHEN total >= 0 THEN (2 * total * 10000 + k) // (2 * k)
                      ELSE -((2 * (-total) * 10000 + k) // (2 * k)) END AS DECIMAL(38,0)) * 0.0000000001
            AS DECIMAL(20,10)) AS avg_global_temperature,
       CAST(CAST(micro - lag(micro, 120) OVER (PARTITION BY r.location ORDER BY r.datetime) AS DECIMAL(38,0))
            * 0.000001 AS DECIMAL(17,6)) AS temperature_change
FROM report r JOIN windows w ON r.datetime = w.datetime
