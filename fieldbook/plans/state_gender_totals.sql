-- Per state and gender totals, with the generated total of the previous gender (nulls first).
WITH t AS (
  SELECT state, gender, CAST(SUM(aadhaar_generated) AS BIGINT) AS generated_aadhaar_card_count,
         CAST(SUM(rejected) AS BIGINT) AS rejected_aadhaar_count
  FROM enrolments GROUP BY state, gender)
SELECT *, lag(generated_aadhaar_card_count) OVER (PARTITION BY state ORDER BY gender ASC NULLS FIRST)
          AS total_female_aadhaar_register
FROM t
