-- Combined rejections over rows whose state is exactly Maharashtra or Uttar Pradesh.
SELECT CAST(SUM(rejected) AS BIGINT) AS aadhaar_rejected_count
FROM enrolments WHERE state IN ('Maharashtra', 'Uttar Pradesh')
