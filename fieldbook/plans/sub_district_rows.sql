-- Per district name across states, rows that name a sub-district.
SELECT district, CAST(COUNT(sub_district) AS BIGINT) AS sub_district_count FROM enrolments GROUP BY district
