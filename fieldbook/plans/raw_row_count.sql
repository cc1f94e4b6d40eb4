-- Every raw row counted.
SELECT CAST(COUNT(*) AS BIGINT) AS row_count FROM observations
