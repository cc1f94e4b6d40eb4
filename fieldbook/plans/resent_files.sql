-- Files that share distinct lines with an earlier file, and the file they repeat most.
WITH f AS (SELECT file_name, MIN(line_id) AS first FROM observation_lines GROUP BY 1),
t AS (SELECT DISTINCT file_name, line, first FROM observation_lines JOIN f USING (file_name) WHERE line <> ''),
n AS (SELECT file_name, COUNT(*) AS own FROM t GROUP BY 1),
p AS (
  SELECT a.file_name, b.file_name AS earlier, b.first, COUNT(*) AS shared
  FROM t a JOIN t b ON a.line = b.line AND b.first < a.first GROUP BY ALL
)
SELECT file_name, earlier AS repeats_file, shared AS shared_lines, shared / own AS share, shared / own >= 0.5 AS resent
FROM p JOIN n USING (file_name) QUALIFY ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY shared DESC, first) = 1
