-- Per station, month and element: rounded sum of the scaled daily totals, days with a number, days with readings.
WITH daily AS (
__DAILY__
)
SELECT station_identifier,
       CASE WHEN regexp_full_match(observation_date, '[0-9]{8}')
            THEN strftime(try_strptime(observation_date, '%Y%m%d'), '%Y-%m') END AS month,
       weather_category,
       ROUND(SUM(CAST(calculation_result AS DOUBLE)), 2) AS monthly_total,
       ROUND(AVG(CAST(calculation_result AS DOUBLE)), 2) AS monthly_mean,
       CAST(COUNT(calculation_result) AS BIGINT) AS days_reported,
       CAST(COUNT(*) AS BIGINT) AS days_with_readings
FROM daily
GROUP BY 1, 2, 3
