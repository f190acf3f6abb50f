-- Staging views with a missing id, product, reviewer or rating.
SELECT * FROM (
    SELECT table_name, total_rows, review_id_count, product_id_count, reviewer_id_count,
           rating_count,
           CAST(review_id_count AS DOUBLE) * 100 / total_rows AS review_id_completeness,
           CAST(product_id_count AS DOUBLE) * 100 / total_rows AS product_id_completeness,
           CAST(reviewer_id_count AS DOUBLE) * 100 / total_rows AS reviewer_id_completeness,
           CAST(rating_count AS DOUBLE) * 100 / total_rows AS rating_completeness
    FROM (
        SELECT 'stg_subscription_boxes' AS table_name, count(*) AS total_rows,
               count(review_id) AS review_id_count, count(product_id) AS product_id_count,
               count(reviewer_id) AS reviewer_id_count, count(overall_rating) AS rating_count
        FROM stg_subscription_boxes
        UNION ALL
        SELECT 'stg_gift_cards', count(*), count(review_id), count(product_id),
               count(reviewer_id), count(overall_rating) FROM stg_gift_cards
        UNION ALL
        SELECT 'stg_digital_music', count(*), count(review_id), count(product_id),
               count(reviewer_id), count(overall_rating) FROM stg_digital_music
    )
) WHERE total_rows > 0
    AND (review_id_count <> total_rows OR product_id_count <> total_rows
         OR reviewer_id_count <> total_rows OR rating_count <> total_rows)
