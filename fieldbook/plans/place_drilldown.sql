-- Enrolment figures for the whole table, each state, district and sub-district.
SELECT CAST(3 - GROUPING(state) - GROUPING(district) - GROUPING(sub_district) AS INTEGER) AS level,
       state, district, sub_district,
       CAST(SUM(aadhaar_generated) AS BIGINT) AS generated,
       CAST(SUM(rejected) AS BIGINT) AS rejected,
       CAST(SUM(CASE WHEN regexp_full_match(mobile_number, '[0-9]+') THEN TRY_CAST(mobile_number AS BIGINT) END) AS BIGINT) AS mobile_numbers,
       CAST(SUM(CASE WHEN regexp_full_match(email_id, '[0-9]+') THEN TRY_CAST(email_id AS BIGINT) END) AS BIGINT) AS email_addresses
FROM enrolments
GROUP BY ROLLUP (state, district, sub_district)
