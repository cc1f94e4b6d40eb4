-- Curated rows as the typed text table returns them: measures narrowed to 32-bit float.
SELECT station_identifier, observation_date,
       CAST(Precipitation AS FLOAT) AS Precipitation, CAST(MaxTemparature AS FLOAT) AS MaxTemparature,
       CAST(MinTemparature AS FLOAT) AS MinTemparature, CAST(Snowfall AS FLOAT) AS Snowfall,
       CAST(SnowDepth AS FLOAT) AS SnowDepth, CAST(Evaporation AS FLOAT) AS Evaporation,
       CAST(WaterEquivalentSnowDepth AS FLOAT) AS WaterEquivalentSnowDepth,
       CAST(WaterEquivalentSnowFall AS FLOAT) AS WaterEquivalentSnowFall,
       CAST(Sunshine AS FLOAT) AS Sunshine
FROM curated_station_days
