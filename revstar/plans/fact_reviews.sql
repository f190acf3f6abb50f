-- The fact_reviews model.
SELECT * FROM fact_reviews
