-- Acceptance summary by ten age bands (0-9 ... 90 and above); null or negative ages left out.
WITH t AS (
  SELECT CAST(LEAST(age // 10, 9) AS INTEGER) AS age_band,
         CAST(SUM(aadhaar_generated) AS BIGINT) AS generated, CAST(SUM(rejected) AS BIGINT) AS rejected
  FROM enrolments WHERE age IS NOT NULL AND age >= 0 GROUP BY 1)
SELECT *, ABS(generated - rejected) AS accepted,
       ABS(ABS(generated - rejected) / NULLIF(generated, 0)) * 100 AS acceptance_percentage
FROM t
