-- Valid delivered reading lines split into the eight raw fields (empty field is null).
WITH f AS (SELECT line_id, line, string_split(line, ',') AS p FROM observation_lines WHERE line <> '')
SELECT line_id,
       NULLIF(p[1], '') AS station_identifier, NULLIF(p[2], '') AS observation_date,
       NULLIF(p[3], '') AS observation_type, NULLIF(p[4], '') AS observation_value,
       NULLIF(p[5], '') AS measurement_flag, NULLIF(p[6], '') AS quality_flag,
       NULLIF(p[7], '') AS source_flag, NULLIF(p[8], '') AS other
FROM f
WHERE len(p) = 8
  AND regexp_full_match(p[2], '[0-9]{8}')
  AND try_strptime(p[2], '%Y%m%d') IS NOT NULL
