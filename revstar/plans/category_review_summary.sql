-- Per fact-table category: reviews, products, reviewers, mean rating, sentiments.
SELECT product_category, count(*) AS reviews, count(DISTINCT product_id) AS products,
       count(DISTINCT reviewer_id) AS reviewers, avg(overall_rating) AS avg_rating,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive_reviews,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative_reviews,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_reviews
FROM fact_reviews GROUP BY product_category
