-- Every raw row plus its day text as a date when it is exactly eight digits forming a real day.
SELECT *,
       CASE WHEN regexp_full_match(observation_date, '[0-9]{8}')
            THEN CAST(try_strptime(observation_date, '%Y%m%d') AS DATE) END AS observation_date_format
FROM observations
