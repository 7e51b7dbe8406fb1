-- City ids seen at several coordinate pairs or with several country codes.
SELECT id,
       count(DISTINCT CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN (lon, lat) END) AS coordinates,
       count(DISTINCT country) AS countries, count(*) AS rows
FROM observations WHERE id IS NOT NULL
GROUP BY id
HAVING count(DISTINCT CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN (lon, lat) END) > 1
    OR count(DISTINCT country) > 1
