-- uses: listed_revisions
SELECT file_year, max(file_name) AS file_name, max(revision) AS revision, count(*)::INT AS revision_count
FROM listed_revisions
GROUP BY file_year
