-- Non-empty delivered reading lines that fail validation, with the reason.
WITH f AS (SELECT *, string_split(line, ',') AS p FROM observation_lines WHERE line <> ''),
r AS (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN len(p) <> 8 THEN 'field_count'
              WHEN NOT (regexp_full_match(p[2], '[0-9]{8}') AND try_strptime(p[2], '%Y%m%d') IS NOT NULL)
                   THEN 'bad_date' END AS reason
  FROM f)
SELECT * FROM r WHERE reason IS NOT NULL
