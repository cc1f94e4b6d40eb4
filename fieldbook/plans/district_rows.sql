-- Per state, rows that name a district.
SELECT state, CAST(COUNT(district) AS BIGINT) AS district_count FROM enrolments GROUP BY state
