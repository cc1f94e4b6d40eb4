-- Enrolments with each state, registrar and gender in the most common spelling of its variants.
WITH spellings AS (
  SELECT 'state' AS field, state AS spelling FROM enrolments
  UNION ALL SELECT 'register', register FROM enrolments
  UNION ALL SELECT 'gender', gender FROM enrolments
), counted AS (
  SELECT field, spelling, COUNT(*) AS n,
         translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS variant
  FROM spellings WHERE spelling IS NOT NULL GROUP BY field, spelling
), chosen AS (
  SELECT field, spelling,
         FIRST_VALUE(spelling) OVER (PARTITION BY field, variant ORDER BY n DESC, spelling) AS common
  FROM counted
)
SELECT e.* REPLACE (r.common AS register, s.common AS state, g.common AS gender)
FROM enrolments e
LEFT JOIN chosen r ON r.field = 'register' AND r.spelling = e.register
LEFT JOIN chosen s ON s.field = 'state' AND s.spelling = e.state
LEFT JOIN chosen g ON g.field = 'gender' AND g.spelling = e.gender
