-- Fact reviews rated below 1 or above 5.
SELECT review_id, overall_rating FROM fact_reviews WHERE overall_rating < 1 OR overall_rating > 5
