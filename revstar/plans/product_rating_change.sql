-- Latest minus previous monthly mean rating per product.
SELECT product_id, latest_month_rating, previous_month_rating,
       latest_month_rating - previous_month_rating AS rating_change
FROM product_analysis
