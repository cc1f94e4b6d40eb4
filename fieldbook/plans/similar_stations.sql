-- The five best partners of each station by the correlation of their departures from the monthly mean.
, totals AS (
  SELECT station, day, SUM(x) / 10 AS t FROM all_readings WHERE code = 'TMAX' AND station IS NOT NULL GROUP BY ALL
), d AS (
  SELECT station, day, t - AVG(t) OVER (PARTITION BY station, month(day)) AS x FROM totals
)
SELECT a.station AS station_identifier, b.station AS partner, ROUND(CORR(a.x, b.x), 6) AS correlation, COUNT(*) AS common_days
FROM d a JOIN d b ON a.day = b.day AND a.station <> b.station GROUP BY a.station, b.station
HAVING COUNT(*) >= 30 AND MAX(a.x) - MIN(a.x) > 1e-9 AND MAX(b.x) - MIN(b.x) > 1e-9
QUALIFY ROW_NUMBER() OVER (PARTITION BY a.station ORDER BY correlation DESC, b.station) <= 5
