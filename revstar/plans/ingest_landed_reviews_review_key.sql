-- As ingest_landed_reviews with review_id = MD5 of user, product and time.
SELECT review_id, asin, parent_asin, user_id, reviewer_name, review_text, overall_rating,
       summary, unix_review_time, review_time, helpful_vote, verified_purchase, images,
       CAST(NULL AS TIMESTAMP) AS _loaded_at, file_name AS _source_file, category
FROM (SELECT *, md5(user_id || '|' || coalesce(asin, '') || '|'
                    || coalesce(CAST(unix_review_time AS VARCHAR), '')) AS review_id
      FROM loaded_lines) k
QUALIFY row_number() OVER (PARTITION BY category, review_id ORDER BY load_order, line_no) = 1
    AND NOT EXISTS (SELECT 1 FROM reviews_raw r
                    WHERE r.category = k.category AND r.review_id = k.review_id)
