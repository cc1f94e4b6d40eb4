-- Per station and day text, the scaled sum of one element's decimal values.
-- __CODE__, __LABEL__ and __DIVISOR__ are replaced by the element's code, label and divisor.
SELECT station_identifier,
       observation_date,
       '__LABEL__' AS weather_category,
       CAST(SUM(TRY_CAST(NULLIF(regexp_extract(observation_value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE)) / __DIVISOR__ AS FLOAT) AS calculation_result
FROM observations
WHERE observation_type = '__CODE__'
GROUP BY station_identifier, observation_date
