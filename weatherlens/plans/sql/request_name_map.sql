-- Per (request text, returned city id, returned name) of well-formed bodies: responses and last time seen.
WITH ok AS (
  SELECT query, TRY_CAST(payload->>'$.id' AS BIGINT) AS id, payload->>'$.name' AS name, fetched_at
  FROM raw_responses
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT query, id, name, count(*) AS responses, max(fetched_at) AS last_seen
FROM ok WHERE id IS NOT NULL AND name IS NOT NULL
GROUP BY ALL
