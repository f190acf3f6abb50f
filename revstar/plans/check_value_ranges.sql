-- Ratings and ratios outside their inclusive ranges.
SELECT 'reviews_raw.' || category || '.overall_rating' AS target, review_id AS row_key,
       overall_rating AS value
FROM reviews_raw
WHERE category IN ('subscription_boxes', 'gift_cards', 'digital_music')
  AND NOT (overall_rating BETWEEN 1 AND 5)
UNION ALL
SELECT 'fact_reviews.overall_rating', review_id, overall_rating FROM fact_reviews
WHERE NOT (overall_rating BETWEEN 1 AND 5)
UNION ALL
SELECT 'product_analysis.positive_review_ratio', product_id, positive_review_ratio
FROM product_analysis WHERE NOT (positive_review_ratio BETWEEN 0 AND 1)
