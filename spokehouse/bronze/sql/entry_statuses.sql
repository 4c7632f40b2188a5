WITH entries AS (
    SELECT *,
           coalesce(p_rel_url <> ''
                    AND regexp_full_match(p_sink_folder, '[A-Za-z0-9][A-Za-z0-9 ._-]{0,99}')
                    AND regexp_full_match(p_file_name, '[A-Za-z0-9][A-Za-z0-9 ._-]{0,99}'),
                    false) AS is_valid,
           p_rel_url IN (SELECT rel_url FROM source_files) AS is_served
    FROM feed_manifest
)
SELECT entry_no, p_rel_url, p_sink_folder, p_file_name,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN NOT is_served THEN 'missing_source'
            WHEN entry_no < max(entry_no) FILTER (is_valid AND is_served)
                            OVER (PARTITION BY p_sink_folder, p_file_name) THEN 'superseded'
            ELSE 'landed' END AS status
FROM entries
