-- Cards generated per district name, namesakes merged.
SELECT district, CAST(SUM(aadhaar_generated) AS BIGINT) AS aadhaar_count FROM enrolments GROUP BY district
