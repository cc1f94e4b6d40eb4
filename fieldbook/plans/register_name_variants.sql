-- Spellings of register that collide once case and surrounding spaces are ignored.
WITH s AS (
  SELECT lower(trim(register)) AS name_key, register, CAST(COUNT(*) AS BIGINT) AS row_count
  FROM enrolments WHERE register IS NOT NULL GROUP BY 1, 2)
SELECT * FROM s WHERE name_key IN (SELECT name_key FROM s GROUP BY name_key HAVING COUNT(*) > 1)
