-- What the curation job writes: curated rows without minimum temperature, date renamed.
SELECT station_identifier, observation_date AS observation_date_format,
       Precipitation, MaxTemparature, Snowfall, SnowDepth, Evaporation,
       WaterEquivalentSnowDepth, WaterEquivalentSnowFall, Sunshine
FROM curated_station_days
ORDER BY observation_date_format
