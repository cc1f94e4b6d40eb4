-- Percentiles of a station's daily temperatures within seven days of each day of the year.
, totals AS (
  SELECT station, code, day, SUM(x) AS t FROM all_readings
  WHERE code IN ('TMAX', 'TMIN') AND station IS NOT NULL GROUP BY ALL
), near AS (
  SELECT station, code, t, day + CAST(o AS INTEGER) AS d FROM totals, generate_series(-7, 7) g(o)
), ranked AS (
  SELECT station, code, month(d) AS month, day(d) AS day, t,
         ROW_NUMBER() OVER (PARTITION BY station, code, month(d), day(d) ORDER BY t) AS r,
         COUNT(*) OVER (PARTITION BY station, code, month(d), day(d)) AS n
  FROM near
)
SELECT station AS station_identifier, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
       MIN(t) FILTER (WHERE code = 'TMAX' AND 100 * r >= 10 * n) / 10 AS max_p10,
       MIN(t) FILTER (WHERE code = 'TMAX' AND 100 * r >= 50 * n) / 10 AS max_p50,
       MIN(t) FILTER (WHERE code = 'TMAX' AND 100 * r >= 90 * n) / 10 AS max_p90,
       MIN(t) FILTER (WHERE code = 'TMIN' AND 100 * r >= 10 * n) / 10 AS min_p10,
       MIN(t) FILTER (WHERE code = 'TMIN' AND 100 * r >= 50 * n) / 10 AS min_p50,
       MIN(t) FILTER (WHERE code = 'TMIN' AND 100 * r >= 90 * n) / 10 AS min_p90
FROM ranked GROUP BY ALL
