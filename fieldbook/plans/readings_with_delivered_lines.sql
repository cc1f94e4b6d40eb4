-- Every raw reading and every valid delivered line (8 fields, real day), empty text as null.
SELECT NULLIF(station_identifier, '') AS station_identifier, NULLIF(observation_date, '') AS observation_date,
       NULLIF(observation_type, '') AS observation_type, NULLIF(observation_value, '') AS observation_value,
       NULLIF(measurement_flag, '') AS measurement_flag, NULLIF(quality_flag, '') AS quality_flag,
       NULLIF(source_flag, '') AS source_flag, NULLIF(other, '') AS other
FROM observations
UNION ALL
SELECT NULLIF(p[1], ''), p[2], NULLIF(p[3], ''), NULLIF(p[4], ''),
       NULLIF(p[5], ''), NULLIF(p[6], ''), NULLIF(p[7], ''), NULLIF(p[8], '')
FROM (SELECT string_split(line, ',') AS p FROM observation_lines WHERE line <> '')
WHERE len(p) = 8 AND regexp_full_match(p[2], '[0-9]{8}') AND try_strptime(p[2], '%Y%m%d') IS NOT NULL
