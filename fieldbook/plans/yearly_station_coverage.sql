-- Per station, year and element: days whose scaled total is a number, and days with any reading.
WITH daily AS (
__DAILY__
)
SELECT station_identifier,
       CASE WHEN regexp_full_match(observation_date, '[0-9]{8}')
            THEN CAST(year(try_strptime(observation_date, '%Y%m%d')) AS INTEGER) END AS year,
       weather_category,
       CAST(COUNT(calculation_result) AS BIGINT) AS days_reported,
       CAST(COUNT(*) AS BIGINT) AS days_with_readings
FROM daily
GROUP BY 1, 2, 3
