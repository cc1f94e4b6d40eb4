-- Per state and agency: cards, rejections (nulls as 0) and rejections * 100 / (cards + rejections).
WITH t AS (
  SELECT state, private_agency,
         CAST(COALESCE(SUM(aadhaar_generated), 0) AS BIGINT) AS generated,
         CAST(COALESCE(SUM(rejected), 0) AS BIGINT) AS rejected
  FROM enrolments GROUP BY state, private_agency)
SELECT *, rejected * 100 / NULLIF(generated + rejected, 0) AS rejection_percentage FROM t
