-- Per state, districts whose female rejections beat the next gender's, dense rank 3 or better.
WITH t AS (
  SELECT state, district, gender, CAST(SUM(rejected) AS BIGINT) AS r
  FROM enrolments GROUP BY state, district, gender),
l AS (SELECT *, lead(r) OVER (PARTITION BY state, district ORDER BY gender ASC NULLS FIRST) AS nxt FROM t),
k AS (SELECT state, district, gender, r AS aadhaar_rejected_count FROM l WHERE gender = 'F' AND r > nxt)
SELECT * FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY state ORDER BY aadhaar_rejected_count DESC NULLS LAST) AS INTEGER) AS "rank"
  FROM k)
WHERE "rank" <= 3
