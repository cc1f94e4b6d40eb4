-- The first 50 curated rows by date, then station.
SELECT * FROM curated_station_days
ORDER BY observation_date, station_identifier
LIMIT 50
