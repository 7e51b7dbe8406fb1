-- Report with the original semantics: whole-number rounding before aggregation,
-- comma-split description tokens, first-seen ties, '' when no description.
WITH obs AS (
  SELECT name AS location,
         to_timestamp((epoch_us(datetime) // 60000000) * 60) AS w, datetime,
         CASE WHEN temp >= 0 THEN floor(temp + 0.5) ELSE ceil(temp - 0.5) END AS t,
         description
  FROM observations WHERE datetime IS NOT NULL
), g AS (
  SELECT location, w, CAST(sum(t) AS HUGEINT) AS s, count(t) AS n, max(t) - min(t) AS spread,
         coalesce(string_agg(description, ',' ORDER BY datetime, description), '') AS joined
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
SELECT g.location, g.w AS datetime,
       CAST(CAST(CASE WHEN s >= 0 THEN (2 * s * 10000 + n) // (2 * n)
                      ELSE -((2 * (-s) * 10000 + n) // (2 * n)) END AS DECIMAL(38,0)) * 0.0001
            AS DECIMAL(14,4)) AS avg_temperature,
       CAST(spread AS DECIMAL(11,0)) AS temperature_diff,
       coalesce(m.tok, '') AS "desc"
FROM g LEFT JOIN modes m ON g.location IS NOT DISTINCT FROM m.location AND g.w = m.w
