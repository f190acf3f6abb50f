-- Whether the ledger lacks each landed (path, hash).
SELECT l.path, l.hash,
       NOT EXISTS (SELECT 1 FROM file_ledger f
                   WHERE f.file_path = l.path AND f.file_hash = l.hash) AS is_new
FROM (SELECT DISTINCT path, hash FROM landed_files) l
