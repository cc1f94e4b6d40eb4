-- All nine element totals stacked: station, day text, category, scaled sum as float.
WITH elements(code, label, divisor) AS (
  VALUES ('PRCP', 'Precipitation', 10), ('TMAX', 'MaxTemparature', 10),
         ('TMIN', 'MinTemparature', 10), ('SNOW', 'Snowfall', 10),
         ('SNWD', 'SnowDepth', 10), ('EVAP', 'Evaporation', 10),
         ('WESD', 'WaterEquivalentSnowDepth', 10), ('WESF', 'WaterEquivalentSnowFall', 10),
         ('PSUN', 'Sunshine', 1))
SELECT o.station_identifier,
       o.observation_date,
       e.label AS weather_category,
       CAST(SUM(TRY_CAST(NULLIF(regexp_extract(observation_value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE)) / e.divisor AS FLOAT) AS calculation_result
FROM observations o JOIN elements e ON o.observation_type = e.code
GROUP BY o.station_identifier, o.observation_date, e.label, e.divisor
