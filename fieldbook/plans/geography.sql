-- Distinct state, district and sub-district combinations.
SELECT DISTINCT state, district, sub_district FROM enrolments
