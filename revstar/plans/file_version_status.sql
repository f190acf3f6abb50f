-- Per file name: versions known, loaded and pending, and the newest version.
SELECT file_name, count(*) AS versions,
       count(*) FILTER (WHERE loaded_to_dw) AS loaded,
       count(*) FILTER (WHERE NOT loaded_to_dw) AS pending,
       first(file_hash ORDER BY download_time DESC, file_hash DESC) AS newest_hash,
       first(download_time ORDER BY download_time DESC, file_hash DESC) AS newest_download,
       first(loaded_to_dw ORDER BY download_time DESC, file_hash DESC) AS newest_loaded
FROM file_ledger GROUP BY file_name
