-- Distinct postal codes per state in each month, in twelve months up to it, and so far.
WITH r AS (
  SELECT state, COALESCE(pincode, '<none>') AS pincode, CAST(date_trunc('month', try_strptime(date, '%Y-%m-%d')) AS DATE) AS month
  FROM enrolments WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
), d AS (SELECT DISTINCT * FROM r)
SELECT m.state, m.month, COUNT(DISTINCT d.pincode) FILTER (WHERE d.month = m.month) AS pincodes_month,
       COUNT(DISTINCT d.pincode) FILTER (WHERE d.month > m.month - INTERVAL 12 MONTH) AS pincodes_year,
       COUNT(DISTINCT d.pincode) AS pincodes_so_far
FROM (SELECT DISTINCT state, month FROM r) m
JOIN d ON d.state IS NOT DISTINCT FROM m.state AND d.month <= m.month GROUP BY ALL
