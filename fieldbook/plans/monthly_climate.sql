-- Monthly climate per station over stored readings and valid delivered lines.
WITH fields AS (
  SELECT string_split(line, ',') AS f FROM observation_lines
), readings AS (
  SELECT station_identifier, observation_date, observation_type, observation_value FROM observations
  UNION ALL
  SELECT NULLIF(f[1], ''), f[2], f[3], f[4] FROM fields WHERE len(f) = 8
), v AS (
  SELECT station_identifier, CAST(try_strptime(observation_date, '%Y%m%d') AS DATE) AS day, observation_type AS code,
         TRY_CAST(NULLIF(regexp_extract(observation_value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS x
  FROM readings
  WHERE observation_type IN ('TMAX', 'TMIN', 'PRCP') AND regexp_full_match(observation_date, '[0-9]{8}')
), days AS (
  SELECT station_identifier, day,
         SUM(x) FILTER (WHERE code = 'TMAX') AS tmax,
         SUM(x) FILTER (WHERE code = 'TMIN') AS tmin,
         SUM(x) FILTER (WHERE code = 'PRCP') AS prcp
  FROM v WHERE x IS NOT NULL AND day IS NOT NULL
  GROUP BY station_identifier, day
), months AS (
  SELECT station_identifier, CAST(date_trunc('month', day) AS DATE) AS month,
         AVG(tmax) / 10 AS mean_max_temperature, AVG(tmin) / 10 AS mean_min_temperature,
         SUM(prcp) / 10 AS total_precipitation
  FROM days GROUP BY ALL
)
SELECT m.*, u.usual_max_temperature, u.usual_min_temperature
FROM months m JOIN (
  SELECT station_identifier, month(month) AS calendar_month,
         AVG(mean_max_temperature) AS usual_max_temperature,
         AVG(mean_min_temperature) AS usual_min_temperature
  FROM months GROUP BY ALL
) u ON m.station_identifier IS NOT DISTINCT FROM u.station_identifier AND month(m.month) = u.calendar_month
