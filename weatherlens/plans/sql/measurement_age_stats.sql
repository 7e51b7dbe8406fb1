-- Per city id: age of the reading at poll time, whole seconds.
SELECT id, count(*) AS rows,
       min(floor(epoch(datetime))::BIGINT - dt) AS min_age, max(floor(epoch(datetime))::BIGINT - dt) AS max_age,
       avg(floor(epoch(datetime))::BIGINT - dt) AS avg_age
FROM observations
WHERE id IS NOT NULL AND datetime IS NOT NULL AND dt IS NOT NULL
GROUP BY id
