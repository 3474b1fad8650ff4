-- uses: cohort_states
SELECT
    *,
    (load_state IN (SELECT code FROM cohort_states)) IS TRUE AS load_keeps,
    (extract_state IN (SELECT code FROM cohort_states)) IS TRUE AS extract_keeps
FROM (
    SELECT
        row_id,
        coalesce(code, nullif(state, '')) AS load_state,
        coalesce(code, nullif(upper(state), '')) AS extract_state
    FROM storm_details
    LEFT JOIN cohort_states ON upper(state) = full_name
)
