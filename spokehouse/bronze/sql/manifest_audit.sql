WITH listed AS (
    SELECT p_rel_url AS rel_url, count(*) AS entries,
           count(DISTINCT (p_sink_folder, p_file_name))
               FILTER (p_sink_folder <> '' AND p_file_name <> '') AS targets
    FROM feed_manifest
    GROUP BY p_rel_url
),
addresses AS (
    SELECT rel_url, body IS NOT NULL AS is_served,
           coalesce(entries, 0) AS entries, coalesce(targets, 0) AS targets
    FROM listed FULL JOIN source_files USING (rel_url)
)
SELECT *,
       CASE WHEN NOT is_served THEN 'missing'
            WHEN entries = 0 THEN 'unlisted'
            WHEN targets = 0 THEN 'no_target'
            WHEN targets > 1 THEN 'copied_twice'
            WHEN entries > 1 THEN 'listed_twice'
            ELSE 'ok' END AS finding
FROM addresses
WHERE rel_url <> ''
