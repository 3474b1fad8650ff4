-- Each yearly details file in the listing, once.
SELECT DISTINCT file_name[31:34]::INT AS file_year, file_name, file_name[37:44] AS revision
FROM bulk_files
WHERE regexp_full_match(file_name, 'StormEvents_details-ftp_v1\.0_d[0-9]{4}_c[0-9]{8}\.csv\.gz')
