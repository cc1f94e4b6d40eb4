-- In the top 3 male-share states, top 3 districts (dense rank) by the share of female applications rejected.
WITH t AS (
  SELECT state,
         CAST(COALESCE(SUM(aadhaar_generated) FILTER (WHERE gender = 'M'), 0) AS BIGINT) AS male_generated,
         CAST(COALESCE(SUM(aadhaar_generated), 0) AS BIGINT) AS total_generated
  FROM enrolments GROUP BY state),
p AS (SELECT *, male_generated * 100 / total_generated AS pct FROM t WHERE total_generated <> 0),
s AS (SELECT state FROM (SELECT state, dense_rank() OVER (ORDER BY pct DESC) AS rk FROM p) WHERE rk <= 3),
f AS (
  SELECT state, district,
         CAST(COALESCE(SUM(rejected), 0) AS BIGINT) AS female_rejected,
         CAST(COALESCE(SUM(aadhaar_generated), 0) + COALESCE(SUM(rejected), 0) AS BIGINT) AS female_applications
  FROM enrolments WHERE gender = 'F' GROUP BY state, district),
k AS (
  SELECT f.*, female_rejected * 100 / female_applications AS female_rejection_percentage
  FROM f WHERE female_applications <> 0
    AND EXISTS (SELECT 1 FROM s WHERE s.state IS NOT DISTINCT FROM f.state))
SELECT * FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY state ORDER BY female_rejection_percentage DESC) AS INTEGER) AS "rank"
  FROM k)
WHERE "rank" <= 3
