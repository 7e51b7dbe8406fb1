-- Each window's descriptions joined with ',' (time, then text) and their most
-- frequent comma token, ties to the token seen first.
WITH obs AS (
  SELECT name AS location, to_timestamp((epoch_us(datetime) // 60000000) * 60) AS w, datetime, description
  FROM observations WHERE datetime IS NOT NULL
), g AS (
  SELECT location, w, coalesce(string_agg(description, ',' ORDER BY datetime, description), '') AS joined
  FROM obs GROUP BY ALL
), toks AS (
  SELECT location, w, u.tok, u.pos
  FROM g, LATERAL (SELECT unnest(string_split(regexp_replace(joined, ',+$', ''), ',')) AS tok,
                          generate_subscripts(string_split(regexp_replace(joined, ',+$', ''), ','), 1) AS pos) u
), counts AS (
  SELECT location, w, tok, count(*) AS c, min(pos) AS first FROM toks GROUP BY ALL
), modes AS (
  SELECT location, w, tok FROM counts
  QUALIFY row_number() OVER (PARTITION BY location, w ORDER BY c DESC, first) = 1
)
SELECT g.location, g.w AS datetime, joined, coalesce(m.tok, '') AS token
FROM g LEFT JOIN modes m ON g.location IS NOT DISTINCT FROM m.location AND g.w = m.w
