-- Temperature and precipitation readings that fail a check, one row per failed check.
WITH o AS (
  SELECT *, row_number() OVER () AS id,
         CASE WHEN regexp_full_match(observation_date, '[0-9]{8}') THEN CAST(try_strptime(observation_date, '%Y%m%d') AS DATE) END AS day,
         TRY_CAST(NULLIF(regexp_extract(observation_value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS x
  FROM observations WHERE observation_type IN ('TMAX', 'TMIN', 'PRCP')
), v AS (
  SELECT DISTINCT station_identifier AS s, observation_type AS c, day AS d, x FROM o
  WHERE day IS NOT NULL AND x IS NOT NULL AND observation_type <> 'PRCP'
), near AS (
  SELECT a.s, a.c, a.d, a.x, b.d - a.d AS side, MIN(abs(a.x - b.x)) AS gap
  FROM v a JOIN v b ON a.s = b.s AND a.c = b.c AND (b.d = a.d - 1 OR b.d = a.d + 1) GROUP BY ALL
), jumps AS (SELECT s, c, d, x FROM near GROUP BY ALL HAVING COUNT(*) = 2 AND MIN(gap) > 250),
limits AS (
  SELECT s, d, MAX(x) FILTER (WHERE c = 'TMAX') AS highest, MIN(x) FILTER (WHERE c = 'TMIN') AS lowest FROM v GROUP BY ALL
), failed AS (
  SELECT id, 'value' AS failed_check FROM o WHERE x IS NULL
  UNION ALL SELECT id, 'date' FROM o WHERE day IS NULL
  UNION ALL SELECT id, 'bounds' FROM o WHERE day IS NOT NULL AND x IS NOT NULL
    AND CASE observation_type WHEN 'PRCP' THEN x NOT BETWEEN 0 AND 20000 ELSE x NOT BETWEEN -900 AND 600 END
  UNION ALL SELECT id, 'order' FROM o JOIN limits ON s = station_identifier AND d = day
    WHERE observation_type = 'TMIN' AND x > highest OR observation_type = 'TMAX' AND x < lowest
  UNION ALL SELECT id, 'jump' FROM o JOIN jumps j ON j.s = station_identifier AND j.c = observation_type AND j.d = day AND j.x = o.x
)
SELECT station_identifier, observation_date, observation_type, observation_value, measurement_flag, quality_flag,
       source_flag, other, failed_check
FROM failed JOIN o USING (id)
