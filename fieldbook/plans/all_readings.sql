-- Stored readings and valid delivered lines (8 fields), with the day and the value read.
SELECT * FROM (
  SELECT station_identifier AS station, observation_type AS code, delivered,
         CASE WHEN regexp_full_match(observation_date, '[0-9]{8}') THEN CAST(try_strptime(observation_date, '%Y%m%d') AS DATE) END AS day,
         TRY_CAST(NULLIF(regexp_extract(observation_value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS x
  FROM (
    SELECT station_identifier, observation_date, observation_type, observation_value, false AS delivered FROM observations
    UNION ALL
    SELECT NULLIF(f[1], ''), f[2], f[3], f[4], true
    FROM (SELECT string_split(line, ',') AS f FROM observation_lines) WHERE len(f) = 8
  )
) WHERE day IS NOT NULL AND x IS NOT NULL
