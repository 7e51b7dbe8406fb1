-- Each gap over 30 minutes with the nearest other city id that had no such gap within it.
WITH polls AS (
  SELECT DISTINCT id, datetime FROM observations WHERE id IS NOT NULL AND datetime IS NOT NULL
), gaps AS (
  SELECT id, datetime AS gap_start, following AS gap_end
  FROM (SELECT *, lead(datetime) OVER (PARTITION BY id ORDER BY datetime) AS following FROM polls)
  WHERE following - datetime > INTERVAL 30 MINUTE
), places AS (
  SELECT id, CAST(lon AS DOUBLE) AS lon, CAST(lat AS DOUBLE) AS lat
  FROM (SELECT id, lon, lat, count(*) AS n FROM observations
        WHERE id IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, lon, lat) = 1
), marks AS (
  SELECT g.id, g.gap_start, g.gap_end, p.id AS other, p.datetime AS t
  FROM gaps g JOIN polls p ON p.id != g.id AND p.datetime BETWEEN g.gap_start AND g.gap_end
  UNION
  SELECT g.id, g.gap_start, g.gap_end, o.id, unnest([g.gap_start, g.gap_end])
  FROM gaps g JOIN places o ON o.id != g.id
), bridged AS (
  SELECT id, gap_start, gap_end, other
  FROM (SELECT *, lead(t) OVER (PARTITION BY id, gap_start, other ORDER BY t) - t AS pause FROM marks)
  GROUP BY ALL HAVING max(pause) <= INTERVAL 30 MINUTE
), near AS (
  SELECT b.id, b.gap_start, b.other,
         2 * 6371 * asin(sqrt(pow(sin(radians(o.lat - p.lat) / 2), 2)
                              + cos(radians(o.lat)) * cos(radians(p.lat)) * pow(sin(radians(o.lon - p.lon) / 2), 2))) AS km
  FROM bridged b JOIN places p ON p.id = b.id JOIN places o ON o.id = b.other
  QUALIFY row_number() OVER (PARTITION BY b.id, b.gap_start ORDER BY km, b.other) = 1
)
SELECT g.id, g.gap_start, g.gap_end, n.other AS substitute_id, n.km AS distance_km
FROM gaps g LEFT JOIN near n ON n.id = g.id AND n.gap_start = g.gap_start
