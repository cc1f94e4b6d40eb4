-- Curated rows over the valid delivered lines alone (8 fields, real day).
WITH readings AS (
  SELECT NULLIF(p[1], '') AS station_identifier, NULLIF(p[2], '') AS observation_date,
         NULLIF(p[3], '') AS observation_type, NULLIF(p[4], '') AS observation_value
  FROM (SELECT string_split(line, ',') AS p FROM observation_lines WHERE line <> '')
  WHERE len(p) = 8 AND regexp_full_match(p[2], '[0-9]{8}') AND try_strptime(p[2], '%Y%m%d') IS NOT NULL
), curated AS (
WITH v AS (
  SELECT station_identifier, observation_date, observation_type, TRY_CAST(NULLIF(regexp_extract(observation_value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS x
  FROM readings
  WHERE observation_type IN ('PRCP', 'TMAX', 'TMIN', 'SNOW', 'SNWD', 'EVAP', 'WESD', 'WESF', 'PSUN')
), s AS (
  SELECT station_identifier, observation_date,
         SUM(x) FILTER (WHERE observation_type = 'PRCP') AS prcp,
         SUM(x) FILTER (WHERE observation_type = 'TMAX') AS tmax,
         SUM(x) FILTER (WHERE observation_type = 'TMIN') AS tmin,
         SUM(x) FILTER (WHERE observation_type = 'SNOW') AS snow,
         SUM(x) FILTER (WHERE observation_type = 'SNWD') AS snwd,
         SUM(x) FILTER (WHERE observation_type = 'EVAP') AS evap,
         SUM(x) FILTER (WHERE observation_type = 'WESD') AS wesd,
         SUM(x) FILTER (WHERE observation_type = 'WESF') AS wesf,
         SUM(x) FILTER (WHERE observation_type = 'PSUN') AS psun
  FROM v GROUP BY station_identifier, observation_date
)
SELECT station_identifier, CAST(strptime(observation_date, '%Y%m%d') AS DATE) AS observation_date,
       COALESCE(ROUND(CAST(CAST(prcp / 10 AS FLOAT) AS DOUBLE), 2), 0.0) AS Precipitation,
       COALESCE(ROUND(CAST(CAST(tmax / 10 AS FLOAT) AS DOUBLE), 2), 0.0) AS MaxTemparature,
       COALESCE(ROUND(CAST(CAST(tmin / 10 AS FLOAT) AS DOUBLE), 2), 0.0) AS MinTemparature,
       COALESCE(ROUND(CAST(CAST(snow / 10 AS FLOAT) AS DOUBLE), 2), 0.0) AS Snowfall,
       COALESCE(ROUND(CAST(CAST(snwd / 10 AS FLOAT) AS DOUBLE), 2), 0.0) AS SnowDepth,
       COALESCE(ROUND(CAST(CAST(evap / 10 AS FLOAT) AS DOUBLE), 2), 0.0) AS Evaporation,
       COALESCE(ROUND(CAST(CAST(wesd / 10 AS FLOAT) AS DOUBLE), 2), 0.0) AS WaterEquivalentSnowDepth,
       COALESCE(ROUND(CAST(CAST(wesf / 10 AS FLOAT) AS DOUBLE), 2), 0.0) AS WaterEquivalentSnowFall,
       COALESCE(ROUND(CAST(CAST(psun AS FLOAT) AS DOUBLE), 2), 0.0) AS Sunshine
FROM s
)
SELECT * FROM curated
