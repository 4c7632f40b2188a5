-- uses: bronze/landed_files, silver/checked_sources
SELECT p_sink_folder, p_file_name, checked_sources.*
FROM landed_files
JOIN expected_headers ON p_sink_folder LIKE folder
JOIN checked_sources USING (table_name, rel_url)
