-- Per state, district and gender totals, with the rejections of the next gender (nulls first).
WITH t AS (
  SELECT state, district, gender, CAST(SUM(aadhaar_generated) AS BIGINT) AS generated_aadhaar_card_count,
         CAST(SUM(rejected) AS BIGINT) AS rejected_aadhaar_count
  FROM enrolments GROUP BY state, district, gender)
SELECT *, lead(rejected_aadhaar_count) OVER (PARTITION BY state, district ORDER BY gender ASC NULLS FIRST)
          AS total_female_aadhaar_rejected_register
FROM t
