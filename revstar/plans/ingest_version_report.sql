-- Per pending version: load order, line counts and what ingestion does with it.
SELECT p.file_path, p.file_name, p.file_hash, p.load_order,
       coalesce(c.lines, 0) AS lines, coalesce(c.blank_lines, 0) AS blank_lines,
       coalesce(c.malformed_lines, 0) AS malformed_lines,
       coalesce(c.missing_user_lines, 0) AS missing_user_lines,
       CASE WHEN p.load_order < (SELECT load_order FROM first_bad) THEN 'load'
            WHEN p.load_order > (SELECT load_order FROM first_bad) THEN 'blocked'
            WHEN c.source_path IS NULL AND p.file_path NOT IN (SELECT path FROM landed_files) THEN 'missing'
            ELSE 'bad' END AS status
FROM pending p
LEFT JOIN file_checks c ON c.source_path = p.file_path
