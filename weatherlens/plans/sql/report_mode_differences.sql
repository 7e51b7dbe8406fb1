-- Windows where the default and the compatible report differ in any reported value.
WITH obs AS (
  SELECT name AS location, to_timestamp((epoch_us(datetime) // 60000000) * 60) AS w, datetime, temp,
         CASE WHEN temp >= 0 THEN floor(temp + 0.5) ELSE ceil(temp - 0.5) END AS t, description
  FROM observations WHERE datetime IS NOT NULL
), g AS (
  SELECT location, w,
         CAST(sum(temp) * 100 AS HUGEINT) AS cents, count(temp) AS n, max(temp) - min(temp) AS spread,
         CAST(sum(t) AS HUGEINT) AS s, max(t) - min(t) AS spread_c,
         coalesce(string_agg(description, ',' ORDER BY datetime, description), '') AS joined
  FROM obs GROUP BY ALL
), descs AS (
  SELECT location, w, description, count(*) AS c FROM obs WHERE description IS NOT NULL GROUP BY ALL
), modes AS (
  SELECT location, w, description AS d FROM descs
  QUALIFY row_number() OVER (PARTITION BY location, w ORDER BY c DESC, description) = 1
), toks AS (
  SELECT location, w, u.tok, u.pos
  FROM g, LATERAL (SELECT unnest(string_split(regexp_replace(joined, ',+$', ''), ',')) AS tok,
                          generate_subscripts(string_split(regexp_replace(joined, ',+$', ''), ','), 1) AS pos) u
), counts AS (
  SELECT location, w, tok, count(*) AS c, min(pos) AS first FROM toks GROUP BY ALL
), tmodes AS (
  SELECT location, w, tok FROM counts
  QUALIFY row_number() OVER (PARTITION BY location, w ORDER BY c DESC, first) = 1
), both_sides AS (
  SELECT g.location, g.w AS datetime,
         CAST(CAST(CASE WHEN cents >= 0 THEN (2 * cents * 10000 + n) // (2 * n)
                        ELSE -((2 * (-cents) * 10000 + n) // (2 * n)) END AS DECIMAL(38,0)) * 0.000001
              AS DECIMAL(16,6)) AS avg_default,
         CAST(CAST(CASE WHEN s >= 0 THEN (2 * s * 10000 + n) // (2 * n)
                        ELSE -((2 * (-s) * 10000 + n) // (2 * n)) END AS DECIMAL(38,0)) * 0.0001
              AS DECIMAL(14,4)) AS avg_compat,
         CAST(spread AS DECIMAL(11,2)) AS diff_default,
         CAST(spread_c AS DECIMAL(11,0)) AS diff_compat,
         m.d AS desc_default,
         coalesce(tm.tok, '') AS desc_compat
  FROM g
  LEFT JOIN modes m ON g.location IS NOT DISTINCT FROM m.location AND g.w = m.w
  LEFT JOIN tmodes tm ON g.location IS NOT DISTINCT FROM tm.location AND g.w = tm.w
)
SELECT * FROM both_sides
WHERE avg_default IS DISTINCT FROM avg_compat
   OR diff_default IS DISTINCT FROM diff_compat
   OR desc_default IS DISTINCT FROM desc_compat
