-- Cards generated per state.
SELECT state, CAST(SUM(aadhaar_generated) AS BIGINT) AS aadhaar_count FROM enrolments GROUP BY state
