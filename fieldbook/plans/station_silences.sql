-- Gaps of more than two weeks between a station's report days, or up to the latest day of all.
WITH d AS (
  SELECT DISTINCT f[1] AS station, CAST(try_strptime(f[2], '%Y%m%d') AS DATE) AS day
  FROM (SELECT string_split(line, ',') AS f FROM observation_lines)
  WHERE len(f) = 8 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]{8}') AND try_strptime(f[2], '%Y%m%d') IS NOT NULL
), g AS (
  SELECT station, day AS last_report, LEAD(day) OVER (PARTITION BY station ORDER BY day) AS next_report,
         MAX(day) OVER () AS latest FROM d
)
SELECT station AS station_identifier, last_report, next_report,
       date_diff('day', last_report, COALESCE(next_report, latest)) AS silent_days
FROM g WHERE date_diff('day', last_report, COALESCE(next_report, latest)) > 14
