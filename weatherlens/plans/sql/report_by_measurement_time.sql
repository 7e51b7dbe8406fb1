-- Window report windowed on the measurement time dt (epoch seconds).
WITH obs AS (
  SELECT name AS location, to_timestamp((dt // 60) * 60) AS datetime, temp, description
  FROM observations WHERE dt IS NOT NULL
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
)
SELECT s.location, s.datetime,
       CAST(CAST(CASE WHEN cents >= 0 THEN (2 * cents * 10000 + n) // (2 * n)
                      ELSE -((2 * (-cents) * 10000 + n) // (2 * n)) END AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(16,6)) AS avg_temperature,
       CAST(spread AS DECIMAL(11,2)) AS temperature_diff,
       m."desc"
FROM stats s LEFT JOIN modes m
  ON s.location IS NOT DISTINCT FROM m.location AND s.datetime = m.datetime
