-- uses: bronze/landed_files
WITH cells AS (
    SELECT p_sink_folder, unnest(header) AS column_name,
           unnest(CASE WHEN record_no > 0 THEN fields END) AS cell
    FROM landed_files JOIN source_records USING (rel_url)
    WHERE len(fields) = len(header)
),
counts AS (
    SELECT p_sink_folder, column_name,
           count(*) FILTER (cell <> '') AS value_count,
           count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '-?\d+'))
               AS integer_values,
           count(*) FILTER (regexp_full_match(cell, '-?\d+\.\d+')) AS decimal_values,
           count(try_strptime(cell, '%m/%d/%Y'))
               FILTER (regexp_full_match(cell, '\d\d?/\d\d?/\d{4}') AND cell NOT LIKE '%/0000')
               AS date_values
    FROM cells
    GROUP BY ALL
)
SELECT *,
       CASE value_count WHEN 0 THEN 'string'
                        WHEN integer_values THEN 'integer'
                        WHEN integer_values + decimal_values THEN 'decimal'
                        WHEN date_values THEN 'date'
                        ELSE 'string' END AS inferred_type
FROM counts
