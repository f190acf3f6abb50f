-- Raw-table category of every known file name.
SELECT file_name,
       CASE WHEN replace(stem, 'meta_', '') = '' THEN 'unknown' ELSE lower(replace(stem, 'meta_', '')) END AS category
FROM (SELECT file_name,
             regexp_replace(regexp_replace(regexp_replace(file_name, '\.gz$', ''), '^.*/', ''),
                            '\.[^.]*$', '') AS stem
      FROM (SELECT filename AS file_name FROM landed_files UNION SELECT file_name FROM file_ledger))
