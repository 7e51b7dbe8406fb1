-- Configured poll interval against the mean interval between distinct polls.
WITH s AS (
  SELECT id, count(DISTINCT datetime) AS polls, min(datetime) AS first, max(datetime) AS last
  FROM observations WHERE id IS NOT NULL AND datetime IS NOT NULL GROUP BY id
), j AS (
  SELECT l.location_id, CAST(coalesce(l.poll_every_sec, 15) AS INTEGER) AS configured_sec,
         CAST(coalesce(s.polls, 0) AS BIGINT) AS polls,
         CASE WHEN s.polls >= 2 THEN (epoch_us(s.last) - epoch_us(s.first)) / 1e6 / (s.polls - 1) END AS mean_interval_sec
  FROM locations l LEFT JOIN s ON s.id = l.location_id
)
SELECT location_id, configured_sec, polls, mean_interval_sec, mean_interval_sec / configured_sec AS drift_ratio FROM j
