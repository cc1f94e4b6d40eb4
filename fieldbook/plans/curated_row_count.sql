-- Distinct station and day-text pairs having any of the nine codes.
SELECT CAST(COUNT(*) AS BIGINT) AS row_count
FROM (SELECT DISTINCT station_identifier, observation_date
      FROM observations
      WHERE observation_type IN ('PRCP', 'TMAX', 'TMIN', 'SNOW', 'SNWD', 'EVAP', 'WESD', 'WESF', 'PSUN'))
