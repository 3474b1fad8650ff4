-- uses: classified_events
SELECT *, unnest(list_where(
    ['alabama', 'dixie', 'tornado'], [is_alabama IS TRUE, is_dixie_cohort IS TRUE, is_tornado_cohort IS TRUE]
)) AS region
FROM classified_events
