-- The ledger after ingestion; registration times of new rows are left out.
SELECT file_name, file_hash, file_path,
       CASE WHEN registered_now THEN NULL ELSE download_time END AS download_time,
       loaded_to_dw OR file_path IN (SELECT file_path FROM loading) AS loaded_to_dw, source_url
FROM registered
