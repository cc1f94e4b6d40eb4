-- District names whose generated total has dense rank 3 or better.
SELECT * FROM (
  SELECT district, aadhaar_count,
         CAST(dense_rank() OVER (ORDER BY aadhaar_count DESC NULLS LAST) AS INTEGER) AS "rank"
  FROM (SELECT district, CAST(SUM(aadhaar_generated) AS BIGINT) AS aadhaar_count FROM enrolments GROUP BY district))
WHERE "rank" <= 3
