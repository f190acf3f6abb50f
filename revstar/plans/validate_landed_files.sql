-- Per landed file: blank, malformed and key-less line counts.
SELECT source_path, lines, blank_lines, malformed_lines, missing_user_lines,
       malformed_lines = 0 AND missing_user_lines = 0 AS loadable
FROM file_checks
