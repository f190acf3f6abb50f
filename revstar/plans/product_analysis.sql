-- The product_analysis model.
SELECT * FROM product_analysis
