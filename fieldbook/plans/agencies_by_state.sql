-- Distinct pairs of state and enrolment agency.
SELECT DISTINCT state, private_agency AS private_agencies_name FROM enrolments
