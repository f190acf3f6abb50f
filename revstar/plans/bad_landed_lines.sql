-- Every landed line that blocks its file, with the reason.
SELECT source_path, line_no, reason, line FROM classified_lines WHERE reason IS NOT NULL
