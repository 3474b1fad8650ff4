-- uses: publication_order
SELECT year, position, event_key FROM publication_order
