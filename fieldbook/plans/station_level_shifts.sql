-- The cut of each station's days that best explains its differences from the network's median.
, totals AS (
  SELECT station, day, SUM(x) AS t FROM all_readings WHERE code = 'TMAX' AND station IS NOT NULL GROUP BY ALL
), diffs AS (
  SELECT station, day, t - MEDIAN(t) OVER (PARTITION BY day) AS x FROM totals
), stats AS (
  SELECT station, COUNT(*) AS n, AVG(x) AS m, VAR_POP(x) AS v FROM diffs
  GROUP BY station HAVING COUNT(*) >= 20 AND MIN(x) <> MAX(x)
), parts AS (
  SELECT c.station, c.day, COUNT(*) FILTER (WHERE d.day < c.day) AS a, COUNT(*) FILTER (WHERE d.day >= c.day) AS b,
         AVG(d.x) FILTER (WHERE d.day < c.day) AS before, AVG(d.x) FILTER (WHERE d.day >= c.day) AS after
  FROM diffs c JOIN diffs d USING (station) GROUP BY ALL
), scored AS (
  SELECT station, day, before, after, (a * (before - m) ** 2 + b * (after - m) ** 2) / v AS score
  FROM parts JOIN stats USING (station) WHERE a >= 10 AND b >= 10
)
SELECT station AS station_identifier, day AS shift_date, score, before / 10 AS mean_before, after / 10 AS mean_after
FROM scored QUALIFY ROW_NUMBER() OVER (PARTITION BY station ORDER BY round(score, 9) DESC, day) = 1
