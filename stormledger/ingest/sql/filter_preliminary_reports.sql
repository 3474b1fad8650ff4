-- uses: cohort_states
SELECT *
FROM storm_reports
WHERE upper(typetext) = 'TORNADO' AND upper(state) IN (SELECT code FROM cohort_states)
