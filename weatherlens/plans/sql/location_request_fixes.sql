-- Locations whose trimmed request was answered under another name: the most
-- frequent returned (id, name), ties to the latest seen, then the lowest id.
WITH ok AS (
  SELECT query, TRY_CAST(payload->>'$.id' AS BIGINT) AS id, payload->>'$.name' AS name, fetched_at
  FROM raw_responses
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), m AS (
  SELECT query, id, name, count(*) AS responses, max(fetched_at) AS last_seen
  FROM ok WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY ALL
), best AS (
  SELECT query, id, name, sum(responses) OVER (PARTITION BY query) AS total FROM m
  QUALIFY row_number() OVER (PARTITION BY query ORDER BY responses DESC, last_seen DESC, id) = 1
)
SELECT l.location_id, l.request, b.id AS returned_id, b.name AS returned_name, b.total AS responses
FROM locations l JOIN best b ON trim(l.request, ' ') = b.query
WHERE b.name <> l.request
