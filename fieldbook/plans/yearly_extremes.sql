-- Yearly climate extremes per station. Spells are found by comparing days, not by counting.
WITH v AS (
  SELECT station_identifier AS station, CAST(try_strptime(observation_date, '%Y%m%d') AS DATE) AS day, observation_type AS code,
         TRY_CAST(NULLIF(regexp_extract(observation_value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS x
  FROM observations
  WHERE observation_type IN ('TMAX', 'TMIN', 'PRCP') AND regexp_full_match(observation_date, '[0-9]{8}')
), days AS (
  SELECT station, day, year(day) AS year,
         SUM(x) FILTER (WHERE code = 'TMAX') / 10 AS tmax,
         SUM(x) FILTER (WHERE code = 'TMIN') / 10 AS tmin,
         SUM(x) FILTER (WHERE code = 'PRCP') / 10 AS prcp
  FROM v WHERE x IS NOT NULL AND day IS NOT NULL
  GROUP BY station, day
), five AS (
  SELECT a.station, a.year, a.day, SUM(b.prcp) AS total
  FROM days a JOIN days b ON a.station = b.station AND a.year = b.year AND b.day BETWEEN a.day - 4 AND a.day
  WHERE a.prcp IS NOT NULL
  GROUP BY a.station, a.year, a.day
), dry AS (
  SELECT station, year, day FROM days WHERE prcp < 1
), starts AS (
  SELECT station, year, day FROM dry d
  WHERE NOT EXISTS (SELECT 1 FROM dry p WHERE p.station = d.station AND p.year = d.year AND p.day = d.day - 1)
), ends AS (
  SELECT station, year, day FROM dry d
  WHERE NOT EXISTS (SELECT 1 FROM dry n WHERE n.station = d.station AND n.year = d.year AND n.day = d.day + 1)
), spells AS (
  SELECT s.station, s.year, s.day, MIN(e.day) - s.day + 1 AS length
  FROM starts s JOIN ends e ON s.station = e.station AND s.year = e.year AND e.day >= s.day
  GROUP BY s.station, s.year, s.day
), longest AS (
  SELECT station, year, MAX(length) AS length FROM spells GROUP BY station, year
), wettest AS (
  SELECT station, year, MAX(total) AS total FROM five GROUP BY station, year
)
SELECT d.station AS station_identifier, d.year,
       CASE WHEN COUNT(tmin) > 0 THEN COUNT(*) FILTER (WHERE tmin < 0) END AS frost_days,
       CASE WHEN COUNT(tmax) > 0 THEN COUNT(*) FILTER (WHERE tmax > 25) END AS summer_days,
       MAX(prcp) AS wettest_day,
       ANY_VALUE(w.total) AS wettest_five_days,
       CASE WHEN COUNT(prcp) > 0 THEN COALESCE(ANY_VALUE(l.length), 0) END AS longest_dry_spell
FROM days d
LEFT JOIN longest l ON l.station = d.station AND l.year = d.year
LEFT JOIN wettest w ON w.station = d.station AND w.year = d.year
GROUP BY d.station, d.year
