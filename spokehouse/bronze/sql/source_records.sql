-- Every non-empty line of every source, split into fields. The header is record 0.
WITH files AS (
    SELECT rel_url,
           list_filter(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line <> '') AS lines
    FROM source_files
),
lines AS (
    SELECT rel_url, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM files
)
SELECT rel_url, record_no,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
           lambda token: CASE WHEN regexp_full_match(token, '"(?:[^"\\]|\\.)*"')
                              THEN regexp_replace(token[2:-2], '\\(["\\])', '\1', 'g')
                              ELSE token END
       ) AS fields
FROM lines
