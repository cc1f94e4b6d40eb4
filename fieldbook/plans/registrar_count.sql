-- Distinct registrars, null counted as one more.
SELECT CAST(COUNT(*) AS BIGINT) AS register_count FROM (SELECT DISTINCT register FROM enrolments)
