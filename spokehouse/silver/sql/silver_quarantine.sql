-- uses: silver/checked_records
SELECT p_sink_folder, p_file_name, record_no, reason, bad_column
FROM checked_records
WHERE reason IS NOT NULL
