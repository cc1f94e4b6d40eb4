-- Top 3 states (dense rank) by the percentage of generated cards that went to males.
WITH t AS (
  SELECT state,
         CAST(COALESCE(SUM(aadhaar_generated) FILTER (WHERE gender = 'M'), 0) AS BIGINT) AS male_generated,
         CAST(COALESCE(SUM(aadhaar_generated), 0) AS BIGINT) AS total_generated
  FROM enrolments GROUP BY state),
p AS (SELECT *, male_generated * 100 / total_generated AS male_percentage FROM t WHERE total_generated <> 0)
SELECT * FROM (
  SELECT *, CAST(dense_rank() OVER (ORDER BY male_percentage DESC) AS INTEGER) AS "rank" FROM p)
WHERE "rank" <= 3
