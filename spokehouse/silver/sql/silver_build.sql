-- uses: silver/checked_records
WITH accepted AS (FROM checked_records WHERE reason IS NULL)
SELECT table_name,
       (SELECT count(*) FROM landed_files WHERE p_sink_folder LIKE folder) AS files,
       (SELECT count(reason) FROM checked_records WHERE table_name = dataset.table_name)
           AS refused_records,
       (SELECT count(*) FROM accepted WHERE table_name = dataset.table_name) AS row_count,
       len(expected)::INT + CASE table_name WHEN 'calendar' THEN 2 WHEN 'customers' THEN 1 ELSE 0
                            END AS column_count,
       (SELECT coalesce(sum(null_count), 0)::BIGINT FROM accepted
        WHERE table_name = dataset.table_name) AS null_cells
FROM expected_headers AS dataset
