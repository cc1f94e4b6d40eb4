-- Distinct registrar names.
SELECT DISTINCT register AS register_names FROM enrolments
