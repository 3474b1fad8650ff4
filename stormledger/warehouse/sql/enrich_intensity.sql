-- uses: source_ratings
SELECT row_id, intensity_ratings.* FROM source_ratings LEFT JOIN intensity_ratings ON normalized = rating_code
