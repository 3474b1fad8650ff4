-- uses: intensity_dimension
SELECT d.rating_code, count(e.rating_code) AS row_count
FROM intensity_dimension AS d LEFT JOIN stored_events AS e ON d.rating_code = e.rating_code
WHERE d.is_missing
GROUP BY d.rating_code
