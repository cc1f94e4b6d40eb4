-- One row per station and day text with any of the nine codes; rounded measures, null where absent.
WITH v AS (
  SELECT station_identifier, observation_date, observation_type, TRY_CAST(NULLIF(regexp_extract(observation_value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS x
  FROM observations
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
SELECT station_identifier, observation_date,
       ROUND(CAST(CAST(prcp / 10 AS FLOAT) AS DOUBLE), 2) AS Precipitation,
       ROUND(CAST(CAST(tmax / 10 AS FLOAT) AS DOUBLE), 2) AS MaxTemparature,
       ROUND(CAST(CAST(tmin / 10 AS FLOAT) AS DOUBLE), 2) AS MinTemparature,
       ROUND(CAST(CAST(snow / 10 AS FLOAT) AS DOUBLE), 2) AS Snowfall,
       ROUND(CAST(CAST(snwd / 10 AS FLOAT) AS DOUBLE), 2) AS SnowDepth,
       ROUND(CAST(CAST(evap / 10 AS FLOAT) AS DOUBLE), 2) AS Evaporation,
       ROUND(CAST(CAST(wesd / 10 AS FLOAT) AS DOUBLE), 2) AS WaterEquivalentSnowDepth,
       ROUND(CAST(CAST(wesf / 10 AS FLOAT) AS DOUBLE), 2) AS WaterEquivalentSnowFall,
       ROUND(CAST(CAST(psun AS FLOAT) AS DOUBLE), 2) AS Sunshine
FROM s
