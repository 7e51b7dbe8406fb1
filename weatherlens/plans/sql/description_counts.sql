-- Rows per (name, UTC day, exact description).
SELECT name AS location, CAST(timezone('UTC', datetime) AS DATE) AS date, description, count(*) AS rows
FROM observations
WHERE datetime IS NOT NULL AND description IS NOT NULL
GROUP BY ALL
