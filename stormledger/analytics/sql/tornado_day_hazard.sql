WITH used AS (
    SELECT row_number() OVER () AS row_id, * FROM stored_events
    WHERE record_status = 'confirmed' AND occurred_at IS NOT NULL
), points AS (
    SELECT
        row_id, occurred_at, rating_value,
        unnest([begin_latitude, end_latitude]) AS lat, unnest([begin_longitude, end_longitude]) AS lon
    FROM used
), parallels AS (
    SELECT *, unnest(range((lat * 4)::INT - 2, (lat * 4)::INT + 3))::INT AS lat_step
    FROM points WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), places AS (
    SELECT *, (
        unnest(IF(abs(lat) > 70, range(1440), range((lon * 4)::INT - 6, (lon * 4)::INT + 7))) + 2160
    ) % 1440 - 720 AS lon_step
    FROM parallels WHERE abs(lat_step) <= 360
)
SELECT
    lat_step,
    lon_step::INT AS lon_step,
    count(DISTINCT row_id) AS tornadoes,
    count(DISTINCT occurred_at::DATE) AS tornado_days,
    count(DISTINCT occurred_at::DATE) FILTER (WHERE rating_value >= 2) AS significant_days,
    count(DISTINCT year(occurred_at)) / (SELECT max(year(occurred_at)) - min(year(occurred_at)) + 1 FROM used)
        AS yearly_chance
FROM places
WHERE 2 * 3958.8 * asin(sqrt(
    sin(radians(lat_step / 4 - lat) / 2) ^ 2
    + cos(radians(lat)) * cos(radians(lat_step / 4)) * sin(radians(lon_step / 4 - lon) / 2) ^ 2
)) <= 25
GROUP BY lat_step, lon_step
