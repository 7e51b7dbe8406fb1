-- Names seen with two or more distinct city ids.
SELECT name, list_sort(list(DISTINCT id)) AS ids,
       list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS countries,
       count(*) AS rows
FROM observations
WHERE name IS NOT NULL AND id IS NOT NULL
GROUP BY name
HAVING count(DISTINCT id) >= 2
