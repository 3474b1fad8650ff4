-- uses: classified_events
SELECT
    state, decade, intensity_class,
    count(*) AS tornadoes,
    sum(injuries)::BIGINT AS injuries,
    sum(fatalities)::BIGINT AS fatalities,
    sum(property_damage_usd) AS property_damage_usd,
    sum(crop_damage_usd) AS crop_damage_usd,
    count(property_damage_usd) AS damage_known
FROM classified_events
WHERE confirmed AND state IS NOT NULL AND occurred_at IS NOT NULL AND intensity_class IS NOT NULL
GROUP BY CUBE (state, decade, intensity_class)
HAVING tornadoes > 0
