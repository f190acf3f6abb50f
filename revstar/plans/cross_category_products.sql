-- Products listed under two or more modelled categories.
SELECT l.product_id, l.categories, l.raw_rows, d.product_category AS assigned_category
FROM (SELECT asin AS product_id, count(DISTINCT category) AS categories, count(*) AS raw_rows
      FROM reviews_raw
      WHERE category IN ('subscription_boxes', 'gift_cards', 'digital_music') AND asin IS NOT NULL
      GROUP BY asin HAVING count(DISTINCT category) >= 2) l
LEFT JOIN dim_products d ON d.product_id = l.product_id
