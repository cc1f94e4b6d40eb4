-- Rejections of each agency beside those expected from the rates of the groups it works in.
WITH g AS (
  SELECT private_agency, state, district, gender, SUM(COALESCE(aadhaar_generated, 0)) + SUM(COALESCE(rejected, 0)) AS applications,
         SUM(COALESCE(rejected, 0)) AS rejected
  FROM enrolments GROUP BY ALL
), e AS (
  SELECT *, applications * SUM(rejected) OVER w / NULLIF(SUM(applications) OVER w, 0) AS expected
  FROM g WINDOW w AS (PARTITION BY state, district, gender)
)
SELECT private_agency, CAST(SUM(applications) AS BIGINT) AS applications, CAST(SUM(rejected) AS BIGINT) AS rejected,
       COALESCE(SUM(expected), 0) AS expected_rejected, SUM(rejected) / NULLIF(COALESCE(SUM(expected), 0), 0) AS ratio
FROM e GROUP BY private_agency
