-- uses: event_fact
SELECT
    relation_name,
    IF(relation_name LIKE 'stg%', 'staging', 'marts') AS layer,
    IF(layer = 'staging', 'view', 'table') AS kind,
    row_count,
    column_count,
    IF(kind = 'table', true, NULL) AS described
FROM (
    SELECT 'stg_confirmed' AS relation_name, count(*) AS row_count, 21 AS column_count FROM stage_confirmed
    UNION ALL SELECT 'stg_preliminary', count(*), 24 FROM stage_preliminary
    UNION ALL SELECT 'dim_intensities', count(*), 7 FROM intensity_ratings
    UNION ALL SELECT 'fct_events', count(*), 36 FROM event_fact
    UNION ALL SELECT 'agg_annual', count(DISTINCT [year(occurred_at)]), 4 FROM event_fact WHERE is_alabama
    UNION ALL SELECT 'agg_county', count(DISTINCT [state, county]), 7 FROM event_fact WHERE is_alabama
    UNION ALL
    SELECT
        'agg_monthly',
        count(DISTINCT [month(occurred_at)]) FILTER (is_alabama)
            + count(DISTINCT [month(occurred_at)]) FILTER (is_dixie_cohort)
            + count(DISTINCT [month(occurred_at)]) FILTER (is_tornado_cohort),
        6
    FROM event_fact
)
