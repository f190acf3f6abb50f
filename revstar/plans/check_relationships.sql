-- Child key values missing from the parent model.
SELECT 'dim_products.product_id' AS target, d.product_id AS value FROM dim_products d
WHERE d.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact_reviews f WHERE f.product_id = d.product_id)
UNION ALL
SELECT 'product_analysis.product_id', p.product_id FROM product_analysis p
WHERE p.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = p.product_id)
UNION ALL
SELECT 'reviewer_analysis.reviewer_id', r.reviewer_id FROM reviewer_analysis r
WHERE r.reviewer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_reviewers d WHERE d.reviewer_id = r.reviewer_id)
