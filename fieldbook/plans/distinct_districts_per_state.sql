-- Per state, distinct non-null districts.
SELECT state, CAST(COUNT(DISTINCT district) AS BIGINT) AS district_count FROM enrolments GROUP BY state
