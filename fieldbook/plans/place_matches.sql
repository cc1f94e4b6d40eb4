-- Misspelt places and the names they stand for, following names that are misspelt themselves.
WITH RECURSIVE n AS (
  SELECT 1 AS level, CAST(NULL AS VARCHAR) AS state, CAST(NULL AS VARCHAR) AS district, state AS name, COUNT(*) AS row_count FROM enrolments WHERE state IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 2, state, NULL, district, COUNT(*) FROM enrolments WHERE district IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 3, state, district, sub_district, COUNT(*) FROM enrolments WHERE sub_district IS NOT NULL GROUP BY ALL
), p AS (
  SELECT *, translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain FROM n
), m AS (
  SELECT a.level, a.state, a.district, a.name, a.row_count, b.name AS target
  FROM p a JOIN p b ON a.level = b.level AND a.state IS NOT DISTINCT FROM b.state AND a.district IS NOT DISTINCT FROM b.district
   AND a.name <> b.name AND b.row_count >= 10 * a.row_count AND abs(len(a.plain) - len(b.plain)) <= 1
  WHERE a.plain = b.plain OR list_has_any(
    list_concat([a.plain], [a.plain[:i - 1] || a.plain[i + 1:] FOR i IN range(1, len(a.plain) + 1)]),
    list_concat([b.plain], [b.plain[:i - 1] || b.plain[i + 1:] FOR i IN range(1, len(b.plain) + 1)]))
   AND (len(a.plain) <> len(b.plain) OR list_sum([CAST(a.plain[i] <> b.plain[i] AS INTEGER) FOR i IN range(1, len(a.plain) + 1)]) = 1)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY a.level, a.state, a.district, a.name ORDER BY b.row_count DESC, b.name) = 1
), c AS (
  SELECT *, 0 AS depth FROM m
  UNION ALL
  SELECT c.level, c.state, c.district, c.name, c.row_count, m.target, c.depth + 1
  FROM c JOIN m ON m.level = c.level AND m.state IS NOT DISTINCT FROM c.state AND m.district IS NOT DISTINCT FROM c.district AND m.name = c.target
)
SELECT level, state, district, name, row_count, target AS correct_name
FROM c QUALIFY ROW_NUMBER() OVER (PARTITION BY level, state, district, name ORDER BY depth DESC) = 1
