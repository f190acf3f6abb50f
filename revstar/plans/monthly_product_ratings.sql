-- Monthly mean rating per product and the previous month present.
SELECT product_id, review_month, count(*) AS review_count,
       avg(overall_rating) AS monthly_avg_rating,
       lag(avg(overall_rating)) OVER (PARTITION BY product_id
                                      ORDER BY review_month ASC NULLS LAST) AS previous_month_rating
FROM fact_reviews GROUP BY product_id, review_month
