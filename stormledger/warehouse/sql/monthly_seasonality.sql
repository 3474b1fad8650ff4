-- uses: regional_events
SELECT
    region,
    month(occurred_at)::INT AS month_number,
    monthname(occurred_at)[1:3] AS month,
    count(*) FILTER (confirmed) AS confirmed_tornadoes,
    count(*) FILTER (preliminary) AS preliminary_tornado_reports,
    count(*) FILTER (significant) AS significant_tornadoes
FROM regional_events
GROUP BY ALL
