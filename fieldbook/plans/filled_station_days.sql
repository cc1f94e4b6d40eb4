-- Every day of each station's span, with temperatures measured or on the line between neighbours.
WITH v AS (
  SELECT station_identifier AS station, observation_type AS code,
         CASE WHEN regexp_full_match(observation_date, '[0-9]{8}') THEN CAST(try_strptime(observation_date, '%Y%m%d') AS DATE) END AS day,
         TRY_CAST(NULLIF(regexp_extract(observation_value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS x
  FROM observations WHERE observation_type IN ('TMAX', 'TMIN')
), totals AS (
  SELECT station, code, day, SUM(x) / 10 AS t FROM v WHERE day IS NOT NULL AND x IS NOT NULL GROUP BY ALL
), calendar AS (
  SELECT station, CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM totals GROUP BY station
), filled AS (
  SELECT c.station, c.day, k.code, a.day = c.day AS measured,
         CASE WHEN a.day = c.day THEN a.t
              ELSE a.t + (b.t - a.t) * date_diff('day', a.day, c.day) / date_diff('day', a.day, b.day) END AS t
  FROM calendar c CROSS JOIN (VALUES ('TMAX'), ('TMIN')) k(code)
  ASOF LEFT JOIN totals a ON a.station = c.station AND a.code = k.code AND a.day <= c.day
  ASOF LEFT JOIN totals b ON b.station = c.station AND b.code = k.code AND b.day >= c.day
)
SELECT station AS station_identifier, day AS observation_date,
       MAX(t) FILTER (WHERE code = 'TMAX') AS max_temperature,
       BOOL_OR(NOT measured) FILTER (WHERE code = 'TMAX' AND t IS NOT NULL) AS max_estimated,
       MAX(t) FILTER (WHERE code = 'TMIN') AS min_temperature,
       BOOL_OR(NOT measured) FILTER (WHERE code = 'TMIN' AND t IS NOT NULL) AS min_estimated
FROM filled GROUP BY station, day
