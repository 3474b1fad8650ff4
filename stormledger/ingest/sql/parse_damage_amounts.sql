WITH amounts AS (
    SELECT
        row_id,
        kind,
        replace(upper(trim(regexp_replace(spelling, '[\s\v\x85\pZ]', ' ', 'g'))), ',', '') AS amount,
        trim(regexp_replace(amount, '[KMB]$', '')) AS digits,
        IF(regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?'), try_cast(digits AS DOUBLE), NULL)
            * CASE amount[-1] WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END AS dollars
    FROM (
        SELECT row_id, unnest(['property', 'crops']) AS kind, unnest([damage_property, damage_crops]) AS spelling
        FROM storm_details
    )
)
SELECT
    row_id,
    max(dollars) FILTER (kind = 'property' AND isfinite(dollars)) AS property_damage_usd,
    max(dollars) FILTER (kind = 'crops' AND isfinite(dollars)) AS crop_damage_usd
FROM amounts
GROUP BY row_id
