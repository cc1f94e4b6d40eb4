-- Cards generated and enrolments rejected per state.
SELECT state, CAST(SUM(aadhaar_generated) AS BIGINT) AS aadhaar_genderated_count,
       CAST(SUM(rejected) AS BIGINT) AS aadhaar_rejected_count
FROM enrolments GROUP BY state
