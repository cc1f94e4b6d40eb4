-- Curated rows after the delivery that the curated table before it lacks or holds otherwise.
WITH before_delivery AS (
__BEFORE__
), after_delivery AS (
__AFTER__
), changed AS (
  SELECT * FROM after_delivery EXCEPT SELECT * FROM before_delivery
)
SELECT c.station_identifier, c.observation_date,
       CASE WHEN b.station_identifier IS NULL THEN 'insert' ELSE 'update' END AS change,
       c.* EXCLUDE (station_identifier, observation_date)
FROM changed c
LEFT JOIN before_delivery b USING (station_identifier, observation_date)
