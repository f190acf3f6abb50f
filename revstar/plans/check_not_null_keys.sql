-- NULL count of every key declared not null.
SELECT 'reviews_raw.' || c.category || '.review_id' AS target,
       (SELECT count(*) FROM reviews_raw r
        WHERE r.category = c.category AND r.review_id IS NULL) AS violations
FROM (VALUES ('subscription_boxes'), ('gift_cards'), ('digital_music')) c(category)
UNION ALL SELECT 'dim_products.product_id', count(*) FILTER (WHERE product_id IS NULL) FROM dim_products
UNION ALL SELECT 'fact_reviews.review_id', count(*) FILTER (WHERE review_id IS NULL) FROM fact_reviews
UNION ALL SELECT 'product_analysis.product_id', count(*) FILTER (WHERE product_id IS NULL) FROM product_analysis
UNION ALL SELECT 'reviewer_analysis.reviewer_id', count(*) FILTER (WHERE reviewer_id IS NULL) FROM reviewer_analysis
