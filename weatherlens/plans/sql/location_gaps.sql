-- Per city id, consecutive distinct poll times more than 30 minutes apart.
WITH t AS (
  SELECT DISTINCT id, datetime FROM observations WHERE id IS NOT NULL AND datetime IS NOT NULL
), p AS (
  SELECT id, lag(datetime) OVER (PARTITION BY id ORDER BY datetime) AS gap_start, datetime AS gap_end FROM t
)
SELECT id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 1800 * 1000000
