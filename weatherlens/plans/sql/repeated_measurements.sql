-- Per city id: distinct polls, distinct readings and the share of stale polls.
SELECT id, count(DISTINCT datetime) AS polls, count(DISTINCT dt) AS readings,
       count(DISTINCT datetime) - count(DISTINCT dt) AS stale_polls,
       (count(DISTINCT datetime) - count(DISTINCT dt)) / count(DISTINCT datetime) AS stale_share
FROM observations
WHERE id IS NOT NULL AND datetime IS NOT NULL AND dt IS NOT NULL
GROUP BY id
