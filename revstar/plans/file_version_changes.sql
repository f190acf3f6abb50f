-- Whether each landed file differs from the newest ledger version of its name.
SELECT l.path, l.filename, l.hash,
       (n.newest_hash IS NULL OR n.newest_hash <> l.hash) AS changed,
       substr(l.hash, 1, 8) || '_' || l.filename AS versioned_name
FROM (SELECT DISTINCT path, filename, hash FROM landed_files) l
LEFT JOIN (SELECT file_name, first(file_hash ORDER BY download_time DESC, file_hash DESC) AS newest_hash
           FROM file_ledger GROUP BY file_name) n
  ON n.file_name = l.filename
