-- Distinct states, null counted as one more.
SELECT CAST(COUNT(*) AS BIGINT) AS state_total_count FROM (SELECT DISTINCT state FROM enrolments)
