-- Fact reviews with more than 10,000 characters of text.
SELECT review_id, review_length FROM fact_reviews WHERE review_length > 10000
