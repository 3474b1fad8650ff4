-- uses: source_ratings
SELECT tor_f_scale, normalized AS rating_code, count(*) AS row_count FROM source_ratings GROUP BY ALL
