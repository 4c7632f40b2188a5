-- uses: bronze/landed_files, bronze/expected_headers
WITH realigned AS (
    SELECT [nullif(fields[list_position(header, name)], '') FOR name IN expected] AS texts
    FROM landed_files
    JOIN expected_headers ON p_sink_folder LIKE folder AND table_name = 'sales'
    JOIN source_records USING (rel_url)
    WHERE record_no > 0 AND header <> expected AND len(fields) = len(header)
      AND list_sort([name FOR name IN header IF name IN expected]) = list_sort(expected)
),
parsed AS (
    SELECT texts,
           [CASE WHEN regexp_full_match(field, '\d\d?/\d\d?/\d{4}') AND field NOT LIKE '%/0000'
                 THEN try_strptime(field, '%m/%d/%Y')::DATE END FOR field IN texts] AS dates,
           [CASE WHEN regexp_full_match(field, '-?\d+') THEN try_cast(field AS BIGINT) END
            FOR field IN texts] AS numbers,
           [try_cast(number AS INT) FOR number IN numbers] AS counts
    FROM realigned
)
SELECT dates[1] AS order_date, dates[2] AS stock_date, texts[3] AS order_number,
       numbers[4] AS product_key, numbers[5] AS customer_key, numbers[6] AS territory_key,
       counts[7] AS order_line_item, counts[8] AS order_quantity
FROM parsed
WHERE list_count(texts[4:8]) = list_count(numbers[4:6]) + list_count(counts[7:8])
