-- The first 10 raw rows by all eight columns, nulls first.
SELECT * FROM observations
ORDER BY station_identifier NULLS FIRST, observation_date NULLS FIRST,
         observation_type NULLS FIRST, observation_value NULLS FIRST,
         measurement_flag NULLS FIRST, quality_flag NULLS FIRST,
         source_flag NULLS FIRST, other NULLS FIRST
LIMIT 10
