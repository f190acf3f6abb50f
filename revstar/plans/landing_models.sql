-- Continues the common table expressions of review_models.sql with the
-- landing: the ledger after registering landed_files, pending versions in
-- load order, per-file line checks, the versions an ingestion run loads and
-- their parsed lines. Registration time is a far-future stand-in, later than
-- every stored download time.
, registered AS (
    SELECT file_name, file_hash, file_path, download_time, loaded_to_dw, source_url,
           false AS registered_now
    FROM file_ledger
    UNION ALL
    SELECT filename, hash, first(path ORDER BY fetched_at, path),
           TIMESTAMP '9999-12-31 00:00:00', false, first(url ORDER BY fetched_at, path), true
    FROM landed_files l
    WHERE NOT EXISTS (SELECT 1 FROM file_ledger f
                      WHERE f.file_name = l.filename AND f.file_hash = l.hash)
    GROUP BY filename, hash
),
pending AS (
    SELECT file_path, file_name, file_hash,
           CAST(row_number() OVER (ORDER BY download_time, file_name, file_hash) AS INTEGER)
               AS load_order
    FROM registered WHERE NOT loaded_to_dw
),
classified_lines AS (
    SELECT source_path, line_no, line,
           regexp_matches(coalesce(line, ''), '^\s*$') AS blank,
           CASE WHEN regexp_matches(coalesce(line, ''), '^\s*$') THEN NULL
                WHEN NOT json_valid(line) THEN 'malformed'
                WHEN json_type(line) <> 'OBJECT' THEN 'malformed'
                WHEN json_extract_string(line, '$.user_id') IS NULL THEN 'missing_user_id'
           END AS reason
    FROM review_lines
),
file_checks AS (
    SELECT source_path, count(*) AS lines,
           count(*) FILTER (WHERE blank) AS blank_lines,
           count(*) FILTER (WHERE reason = 'malformed') AS malformed_lines,
           count(*) FILTER (WHERE reason = 'missing_user_id') AS missing_user_lines
    FROM classified_lines GROUP BY source_path
),
first_bad AS (
    SELECT coalesce(min(p.load_order), 2147483647) AS load_order
    FROM pending p LEFT JOIN file_checks c ON c.source_path = p.file_path
    WHERE (c.source_path IS NULL AND p.file_path NOT IN (SELECT path FROM landed_files))
       OR c.malformed_lines > 0 OR c.missing_user_lines > 0
),
loading AS (
    SELECT p.* FROM pending p JOIN first_bad b ON p.load_order < b.load_order
),
parsed_lines AS (
    SELECT source_path, line_no,
           json_extract_string(line, '$.user_id') AS user_id,
           json_extract_string(line, '$.asin') AS asin,
           json_extract_string(line, '$.parent_asin') AS parent_asin,
           json_extract_string(line, '$.reviewer_name') AS reviewer_name,
           json_extract_string(line, '$.text') AS review_text,
           CAST(json_extract_string(line, '$.rating') AS DOUBLE) AS overall_rating,
           json_extract_string(line, '$.title') AS summary,
           CAST(json_extract_string(line, '$.timestamp') AS BIGINT) AS unix_review_time,
           make_timestamp(CAST(floor(CAST(json_extract_string(line, '$.timestamp') AS BIGINT) / 1000.0)
                               AS BIGINT) * 1000000) AS review_time,
           CASE WHEN json_extract(line, '$.helpful_vote') IS NULL THEN 0
                ELSE CAST(json_extract_string(line, '$.helpful_vote') AS INTEGER) END AS helpful_vote,
           CASE WHEN json_extract(line, '$.verified_purchase') IS NULL THEN false
                ELSE CAST(json_extract_string(line, '$.verified_purchase') AS BOOLEAN) END
               AS verified_purchase,
           CASE WHEN json_extract(line, '$.images') IS NULL THEN '[]'
                ELSE CAST(json_extract(line, '$.images') AS VARCHAR) END AS images
    FROM classified_lines WHERE NOT blank AND reason IS NULL
),
loaded_lines AS (
    SELECT p.*, g.load_order, g.file_name,
           CASE WHEN replace(stem, 'meta_', '') = '' THEN 'unknown' ELSE lower(replace(stem, 'meta_', '')) END AS category
    FROM parsed_lines p
    JOIN (SELECT *, regexp_replace(regexp_replace(regexp_replace(file_name, '\.gz$', ''),
                                                  '^.*/', ''), '\.[^.]*$', '') AS stem
          FROM loading) g
      ON p.source_path = g.file_path
)
