-- Distinct postal codes, null counted as one more.
SELECT CAST(COUNT(*) AS BIGINT) AS unique_pincode FROM (SELECT DISTINCT pincode FROM enrolments)
