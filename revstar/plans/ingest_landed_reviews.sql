-- Rows an ingestion run appends: first line per (category, user) among the
-- loadable versions, without keys already stored. The load time is left out.
SELECT review_id, asin, parent_asin, user_id, reviewer_name, review_text, overall_rating,
       summary, unix_review_time, review_time, helpful_vote, verified_purchase, images,
       CAST(NULL AS TIMESTAMP) AS _loaded_at, file_name AS _source_file, category
FROM (SELECT *, user_id AS review_id,
             row_number() OVER (PARTITION BY category, user_id ORDER BY load_order, line_no) AS rn
      FROM loaded_lines) w
WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM reviews_raw r WHERE r.category = w.category AND r.review_id = w.review_id)
