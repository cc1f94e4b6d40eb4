-- Per state and district, distinct non-null sub-districts.
SELECT state, district, CAST(COUNT(DISTINCT sub_district) AS BIGINT) AS sub_district_count
FROM enrolments GROUP BY state, district
