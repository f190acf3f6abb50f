-- Key values seen more than once where the key is declared unique.
SELECT 'reviews_raw.' || category || '.review_id' AS target, review_id AS value, count(*) AS n
FROM reviews_raw
WHERE category IN ('subscription_boxes', 'gift_cards', 'digital_music') AND review_id IS NOT NULL
GROUP BY category, review_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products.product_id', product_id, count(*) FROM dim_products
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_reviews.review_id', review_id, count(*) FROM fact_reviews
WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
