-- Values outside the accepted sets, with their counts.
SELECT 'dim_products.product_category' AS target, product_category AS value, count(*) AS n
FROM dim_products
WHERE product_category NOT IN ('subscription_boxes', 'gift_cards', 'digital_music')
GROUP BY product_category
UNION ALL
SELECT 'fact_reviews.sentiment', sentiment, count(*) FROM fact_reviews
WHERE sentiment NOT IN ('positive', 'negative', 'neutral') GROUP BY sentiment
UNION ALL
SELECT 'reviewer_analysis.reviewer_impact_category', reviewer_impact_category, count(*)
FROM reviewer_analysis
WHERE reviewer_impact_category NOT IN ('high_impact', 'medium_impact', 'low_impact')
GROUP BY reviewer_impact_category
