-- States whose generated total has dense rank 3 or better.
SELECT * FROM (
  SELECT state, aadhaar_count,
         CAST(dense_rank() OVER (ORDER BY aadhaar_count DESC NULLS LAST) AS INTEGER) AS "rank"
  FROM (SELECT state, CAST(SUM(aadhaar_generated) AS BIGINT) AS aadhaar_count FROM enrolments GROUP BY state))
WHERE "rank" <= 3
