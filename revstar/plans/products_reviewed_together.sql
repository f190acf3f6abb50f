-- The ten products whose reviewers overlap most with those of each product.
, pairs AS (SELECT DISTINCT product_id, reviewer_id FROM fact_reviews WHERE reviewer_id IS NOT NULL),
sizes AS (SELECT product_id, count(*) AS n FROM pairs GROUP BY product_id),
overlapping AS (
    SELECT a.product_id, b.product_id AS related_product_id, count(*) AS shared_reviewers
    FROM pairs a JOIN pairs b ON a.reviewer_id = b.reviewer_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 2
),
scored AS (
    SELECT o.*, CAST(shared_reviewers AS DOUBLE) / (x.n + y.n - shared_reviewers) AS similarity
    FROM overlapping o JOIN sizes x USING (product_id) JOIN sizes y ON y.product_id = o.related_product_id
)
SELECT product_id, CAST(row_number() OVER best AS INTEGER) AS rank, related_product_id, shared_reviewers, similarity
FROM scored
WINDOW best AS (PARTITION BY product_id ORDER BY similarity DESC, shared_reviewers DESC, related_product_id)
QUALIFY row_number() OVER best <= 10
