SELECT feed_folder, count(*) AS row_count, 8 AS column_count FROM order_lines GROUP BY feed_folder
