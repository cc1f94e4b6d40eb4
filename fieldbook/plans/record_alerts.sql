-- Valid delivered lines whose value breaks their station's stored record.
WITH stored AS (
  SELECT station_identifier AS station, observation_type AS code,
         TRY_CAST(NULLIF(regexp_extract(observation_value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS x
  FROM observations WHERE observation_type IN ('TMAX', 'TMIN', 'PRCP')
), records AS (
  SELECT station, code, MAX(x) AS highest, MIN(x) AS lowest FROM stored GROUP BY station, code
), delivered AS (
  SELECT line_id, f[1] AS station, CAST(try_strptime(f[2], '%Y%m%d') AS DATE) AS day, f[3] AS code,
         TRY_CAST(NULLIF(regexp_extract(f[4], '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS x
  FROM (SELECT line_id, string_split(line, ',') AS f FROM observation_lines)
  WHERE len(f) = 8 AND regexp_full_match(f[2], '[0-9]{8}') AND try_strptime(f[2], '%Y%m%d') IS NOT NULL
)
SELECT line_id, station AS station_identifier, day AS observation_date, code AS observation_type,
       x / 10 AS reading, CASE WHEN code = 'TMIN' THEN lowest ELSE highest END / 10 AS previous_record
FROM delivered JOIN records USING (station, code)
WHERE CASE WHEN code = 'TMIN' THEN x < lowest ELSE x > highest END
