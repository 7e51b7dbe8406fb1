-- Files whose whole text (lines in line_no order, CRLF-joined) equals that of
-- an earlier-arriving file, with the first file (by mtime, then name) of that text.
WITH f AS (
  SELECT file_name, string_agg(line, chr(13) || chr(10) ORDER BY line_no) AS content,
         count(*) AS lines, max(file_mtime) AS mtime
  FROM landing_lines GROUP BY file_name
), o AS (
  SELECT file_name, lines,
         first_value(file_name) OVER (PARTITION BY content ORDER BY mtime, file_name) AS original
  FROM f
)
SELECT file_name, original, lines FROM o WHERE file_name <> original
