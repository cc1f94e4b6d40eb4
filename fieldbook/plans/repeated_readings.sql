-- Station, day and element of the nine codes with more than one reading.
SELECT station_identifier, observation_date, observation_type, CAST(COUNT(*) AS BIGINT) AS reading_count
FROM observations
WHERE observation_type IN ('PRCP', 'TMAX', 'TMIN', 'SNOW', 'SNWD', 'EVAP', 'WESD', 'WESF', 'PSUN')
GROUP BY station_identifier, observation_date, observation_type
HAVING COUNT(*) > 1
