-- uses: bronze/landed_files
SELECT p_sink_folder, p_file_name, rel_url,
       CASE WHEN digits >= '0001' THEN try_strptime(digits, '%Y%m%d')::DATE END AS load_date,
       records
FROM (SELECT *, regexp_extract(p_file_name, '_(\d{8})\.txt$', 1) AS digits FROM landed_files)
WHERE records > 0
