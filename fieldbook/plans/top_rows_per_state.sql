-- Enrolment rows ranked 25 or better by cards generated within their state, ties kept.
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY aadhaar_generated DESC NULLS LAST) AS INTEGER) AS "rank"
  FROM enrolments)
WHERE "rank" <= 25
