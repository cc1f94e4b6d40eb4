-- Per state totals with accepted = |generated - rejected| and |accepted / generated| * 100.
WITH t AS (
  SELECT state, CAST(SUM(aadhaar_generated) AS BIGINT) AS aadhaar_genderated_count,
         CAST(SUM(rejected) AS BIGINT) AS aadhaar_rejected_count
  FROM enrolments GROUP BY state)
SELECT *, ABS(aadhaar_genderated_count - aadhaar_rejected_count) AS accepted_application_count,
       ABS(ABS(aadhaar_genderated_count - aadhaar_rejected_count) / NULLIF(aadhaar_genderated_count, 0)) * 100
         AS accepted_application_percentage
FROM t
