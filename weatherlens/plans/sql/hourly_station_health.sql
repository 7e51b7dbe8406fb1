-- Per city id and UTC hour: rows, distinct polls, distinct readings, stale polls, mean reading age.
SELECT id, to_timestamp((epoch_us(datetime) // 3600000000) * 3600) AS hour,
       count(*) AS rows,
       count(DISTINCT datetime) AS polls,
       count(DISTINCT dt) AS readings,
       count(DISTINCT CASE WHEN dt IS NOT NULL THEN datetime END) - count(DISTINCT dt) AS stale_polls,
       avg(floor(epoch(datetime))::BIGINT - dt) AS avg_age
FROM observations
WHERE id IS NOT NULL AND datetime IS NOT NULL
GROUP BY ALL
