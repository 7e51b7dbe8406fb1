-- One trimmed, form-encoded request per non-empty entry of each location list.
WITH e AS (
  SELECT config_id, trim(u.entry, ' ') AS request, u.pos
  FROM poll_configs,
       LATERAL (SELECT unnest(string_split(locations, ',')) AS entry,
                       generate_subscripts(string_split(locations, ','), 1) AS pos) u
  WHERE locations IS NOT NULL
), kept AS (
  SELECT config_id, request, pos FROM e WHERE request <> ''
)
SELECT config_id, CAST(row_number() OVER (PARTITION BY config_id ORDER BY pos) AS INTEGER) AS ordinal, request,
       replace(replace(replace(url_encode(replace(request, '~', '%7E-TILDE')), '%20', '+'), '%2A', '*'),
               '%257E-TILDE', '%7E') AS query
FROM kept
