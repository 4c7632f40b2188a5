-- uses: bronze/landed_files, bronze/expected_headers
SELECT p_sink_folder, p_file_name,
       if(list_sort(header) = list_sort(expected), 'reordered', 'changed') AS drift,
       coalesce(array_to_string(list_sort(
           [name FOR name IN expected IF NOT list_contains(header, name)]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(
           [name FOR name IN header IF NOT list_contains(expected, name)])), ','), '')
           AS extra_columns,
       records
FROM landed_files
JOIN expected_headers ON p_sink_folder LIKE folder
WHERE header <> expected
