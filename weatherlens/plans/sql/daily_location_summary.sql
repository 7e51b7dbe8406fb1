-- Per (name, UTC day): polls, exact half-up mean, min, max, usual description, first and last poll.
WITH obs AS (
  SELECT name AS location, CAST(timezone('UTC', datetime) AS DATE) AS date, datetime, temp, description
  FROM observations WHERE datetime IS NOT NULL
), s AS (
  SELECT location, date, count(*) AS polls,
         CAST(sum(temp) * 100 AS HUGEINT) AS cents, count(temp) AS n,
         min(temp) AS min_temperature, max(temp) AS max_temperature,
         min(datetime) AS first_poll, max(datetime) AS last_poll
  FROM obs GROUP BY ALL
), descs AS (
  SELECT location, date, description, count(*) AS c
  FROM obs WHERE description IS NOT NULL GROUP BY ALL
), modes AS (
  SELECT location, date, description AS "desc" FROM descs
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY c DESC, description) = 1
)
SELECT s.location, s.date, polls,
       CAST(CAST(CASE WHEN cents >= 0 THEN (2 * cents * 10000 + n) // (2 * n)
                      ELSE -((2 * (-cents) * 10000 + n) // (2 * n)) END AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(16,6)) AS avg_temperature,
       min_temperature, max_temperature, m."desc", first_poll, last_poll
FROM s LEFT JOIN modes m ON s.location IS NOT DISTINCT FROM m.location AND s.date = m.date
