-- Station-months that delivered values touch, with their figures after and before the delivery.
, days AS (
  SELECT s.stage, station, day, SUM(x) FILTER (WHERE code = 'TMAX') AS tmax,
         SUM(x) FILTER (WHERE code = 'TMIN') AS tmin, SUM(x) FILTER (WHERE code = 'PRCP') AS prcp
  FROM all_readings JOIN (VALUES ('new'), ('old')) s(stage) ON s.stage = 'new' OR NOT delivered
  WHERE code IN ('TMAX', 'TMIN', 'PRCP') GROUP BY ALL
), months AS (
  SELECT stage, station, CAST(date_trunc('month', day) AS DATE) AS month,
         AVG(tmax) / 10 AS tmax, AVG(tmin) / 10 AS tmin, SUM(prcp) / 10 AS prcp
  FROM days GROUP BY ALL
), figures AS (
  SELECT *, AVG(tmax) OVER w AS usual_max, AVG(tmin) OVER w AS usual_min
  FROM months WINDOW w AS (PARTITION BY stage, station, month(month))
)
SELECT n.station AS station_identifier, n.month, n.tmax AS mean_max_temperature, n.tmin AS mean_min_temperature,
       n.prcp AS total_precipitation, n.usual_max AS usual_max_temperature, n.usual_min AS usual_min_temperature,
       o.tmax AS previous_mean_max_temperature, o.tmin AS previous_mean_min_temperature,
       o.prcp AS previous_total_precipitation, o.usual_max AS previous_usual_max_temperature,
       o.usual_min AS previous_usual_min_temperature
FROM figures n LEFT JOIN figures o
  ON o.stage = 'old' AND o.station IS NOT DISTINCT FROM n.station AND o.month = n.month
WHERE n.stage = 'new' AND EXISTS (
  SELECT 1 FROM all_readings d WHERE d.delivered AND d.code IN ('TMAX', 'TMIN', 'PRCP')
    AND d.station IS NOT DISTINCT FROM n.station AND month(d.day) = month(n.month)
)
