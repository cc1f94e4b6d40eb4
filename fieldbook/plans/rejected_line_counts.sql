-- Per delivered file and reason, the number of non-empty reading lines set aside.
WITH f AS (SELECT file_name, string_split(line, ',') AS p FROM observation_lines WHERE line <> ''),
r AS (
  SELECT file_name,
         CASE WHEN len(p) <> 8 THEN 'field_count'
              WHEN NOT (regexp_full_match(p[2], '[0-9]{8}') AND try_strptime(p[2], '%Y%m%d') IS NOT NULL)
                   THEN 'bad_date' END AS reason
  FROM f)
SELECT file_name, reason, CAST(COUNT(*) AS BIGINT) AS line_count
FROM r WHERE reason IS NOT NULL GROUP BY file_name, reason
