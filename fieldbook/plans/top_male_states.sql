-- States whose male total beats the previous gender's total, dense rank 3 or better by that total.
WITH t AS (
  SELECT state, gender, CAST(SUM(aadhaar_generated) AS BIGINT) AS g
  FROM enrolments GROUP BY state, gender),
l AS (SELECT *, lag(g) OVER (PARTITION BY state ORDER BY gender ASC NULLS FIRST) AS prev FROM t),
k AS (SELECT state, gender, g AS aadhaar_count FROM l WHERE gender = 'M' AND g > prev)
SELECT * FROM (
  SELECT *, CAST(dense_rank() OVER (ORDER BY aadhaar_count DESC NULLS LAST) AS INTEGER) AS "rank" FROM k)
WHERE "rank" <= 3
