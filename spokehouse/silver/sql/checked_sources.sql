-- uses: bronze/entry_statuses, bronze/source_records, bronze/expected_headers
-- The records of every source, checked for each dataset that some entry lands it in.
WITH headers AS (
    SELECT rel_url,
           [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR name IN fields] AS header
    FROM source_records
    WHERE record_no = 0
),
uses AS (
    SELECT DISTINCT table_name, p_rel_url AS rel_url
    FROM entry_statuses JOIN expected_headers ON p_sink_folder LIKE folder
),
records AS (
    SELECT *,
           list_position(list_transform(fields, lambda field, place: field = '' OR CASE types[place]
               WHEN 'b' THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS INT8) NOT NULL
               WHEN 'i' THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS INT) NOT NULL
               WHEN 'p' THEN regexp_full_match(field, '-?0*\d{1,14}(\.\d{1,4})?')
               ELSE true END), false) AS unreadable
    FROM uses
    JOIN expected_headers USING (table_name)
    JOIN headers USING (rel_url)
    JOIN source_records USING (rel_url)
    WHERE record_no > 0
)
SELECT table_name, rel_url, record_no,
       CASE WHEN header <> expected THEN 'header'
            WHEN len(fields) <> len(expected) THEN 'field_count'
            WHEN unreadable > 0 THEN 'bad_number' END AS reason,
       CASE WHEN reason = 'bad_number' THEN spelled[unreadable] END AS bad_column,
       [nullif(field, '') FOR field IN fields] AS texts,
       [CASE WHEN regexp_full_match(field, '\d\d?/\d\d?/\d{4}') AND field NOT LIKE '%/0000'
             THEN try_strptime(field, '%m/%d/%Y')::DATE END FOR field IN fields] AS dates,
       -- A bad date is one more null than the empty fields; in the calendar, two more follow it.
       len(texts) - list_count(texts) + CASE table_name
           WHEN 'sales' THEN list_count(texts[1:2]) - list_count(dates[1:2])
           WHEN 'returns' THEN list_count(texts[1:1]) - list_count(dates[1:1])
           WHEN 'customers' THEN list_count(texts[5:5]) - list_count(dates[5:5])
           WHEN 'calendar' THEN list_count(texts) + 2 - 3 * list_count(dates)
           ELSE 0 END AS null_count
FROM records
