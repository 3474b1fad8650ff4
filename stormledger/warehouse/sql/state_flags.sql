-- uses: cohort_states
SELECT
    code AS state,
    code = 'AL' AS is_alabama,
    cohort = 'dixie' AS is_dixie_cohort,
    cohort = 'tornado' AS is_tornado_cohort
FROM cohort_states
