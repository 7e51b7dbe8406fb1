-- Poll frequency and report period as positive whole seconds, with problems listed.
WITH v AS (
  SELECT config_id,
         CASE WHEN regexp_full_match(trim(frequency_sec, ' '), '[0-9]+')
              THEN TRY_CAST(trim(frequency_sec, ' ') AS INTEGER) END AS f,
         CASE WHEN regexp_full_match(trim(aggregate_period_sec, ' '), '[0-9]+')
              THEN TRY_CAST(trim(aggregate_period_sec, ' ') AS INTEGER) END AS p,
         locations
  FROM poll_configs
), w AS (
  SELECT config_id, CASE WHEN f > 0 THEN f END AS frequency_sec, CASE WHEN p > 0 THEN p END AS period_sec,
         CAST(coalesce(len(list_filter(string_split(coalesce(locations, ''), ','), lambda x: trim(x, ' ') <> '')), 0) AS INTEGER)
           AS location_count
  FROM v
)
SELECT config_id, frequency_sec, period_sec, location_count,
       list_filter([CASE WHEN frequency_sec IS NULL THEN 'frequency' END,
                    CASE WHEN period_sec IS NULL THEN 'period' END], lambda x: x IS NOT NULL) AS problems
FROM w
