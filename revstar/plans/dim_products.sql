-- The dim_products model.
SELECT * FROM dim_products
