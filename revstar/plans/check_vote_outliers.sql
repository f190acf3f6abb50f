-- Reviews more than three sample deviations from their product's mean votes.
SELECT f.product_id, f.review_id, f.helpful_vote, s.avg_helpful_votes, s.stddev_helpful_votes,
       (f.helpful_vote - s.avg_helpful_votes) / NULLIF(s.stddev_helpful_votes, 0) AS z_score
FROM fact_reviews f
JOIN (SELECT product_id, avg(helpful_vote) AS avg_helpful_votes,
             stddev_samp(helpful_vote) AS stddev_helpful_votes
      FROM fact_reviews GROUP BY product_id HAVING count(*) > 10) s
  ON f.product_id = s.product_id
WHERE abs(round((f.helpful_vote - s.avg_helpful_votes) / NULLIF(s.stddev_helpful_votes, 0), 9)) > 3
