-- Versions still to load after registration, in load order.
SELECT file_path, file_name, file_hash, load_order FROM pending
