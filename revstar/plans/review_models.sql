-- The review models as DuckDB common table expressions over the view
-- reviews_raw. Query bodies in this folder are appended after these CTEs.
WITH
stg_subscription_boxes AS (
    SELECT review_id, asin AS product_id, parent_asin, user_id AS reviewer_id, reviewer_name,
           review_text, overall_rating, summary AS review_title, review_time, helpful_vote,
           verified_purchase, images, _loaded_at, _source_file,
           CAST(length(review_text) AS INTEGER) AS review_length,
           coalesce(helpful_vote > 0, false) AS is_helpful
    FROM reviews_raw WHERE category = 'subscription_boxes'
),
stg_gift_cards AS (
    SELECT review_id, asin AS product_id, parent_asin, user_id AS reviewer_id, reviewer_name,
           review_text, overall_rating, summary AS review_title, review_time, helpful_vote,
           verified_purchase, images, _loaded_at, _source_file,
           CAST(length(review_text) AS INTEGER) AS review_length,
           coalesce(helpful_vote > 0, false) AS is_helpful,
           coalesce(contains(lower(review_text), 'redeem'), false) AS mentions_redemption
    FROM reviews_raw WHERE category = 'gift_cards'
),
stg_digital_music AS (
    SELECT review_id, asin AS product_id, parent_asin, user_id AS reviewer_id, reviewer_name,
           review_text, overall_rating, summary AS review_title, review_time, helpful_vote,
           verified_purchase, images, _loaded_at, _source_file,
           CAST(length(review_text) AS INTEGER) AS review_length,
           coalesce(helpful_vote > 0, false) AS is_helpful,
           coalesce(contains(lower(review_text), 'stream'), false) AS mentions_streaming,
           coalesce(contains(lower(review_text), 'download'), false) AS mentions_download
    FROM reviews_raw WHERE category = 'digital_music'
),
staged AS (
    SELECT *, 'subscription_boxes' AS category FROM stg_subscription_boxes
    UNION ALL
    SELECT * EXCLUDE (mentions_redemption), 'gift_cards' AS category FROM stg_gift_cards
    UNION ALL
    SELECT * EXCLUDE (mentions_streaming, mentions_download), 'digital_music' AS category
    FROM stg_digital_music
),
dim_products AS (
    SELECT product_id, parent_asin, product_category, _loaded_at FROM (
        SELECT product_id, parent_asin, category AS product_category, _loaded_at,
               row_number() OVER (PARTITION BY product_id
                                  ORDER BY _loaded_at DESC, category ASC,
                                           parent_asin ASC NULLS LAST) AS rn
        FROM staged
    ) WHERE rn = 1
),
fact_reviews AS (
    SELECT s.review_id, s.product_id, s.reviewer_id, s.reviewer_name, s.overall_rating,
           s.review_time, s.helpful_vote, s.verified_purchase, s.review_length, s.is_helpful,
           p.product_category, s._loaded_at,
           CASE WHEN s.overall_rating >= 4 THEN 'positive'
                WHEN s.overall_rating <= 2 THEN 'negative'
                ELSE 'neutral' END AS sentiment,
           CAST(date_trunc('month', s.review_time) AS TIMESTAMP) AS review_month
    FROM staged s JOIN dim_products p ON s.product_id = p.product_id
),
dim_reviewers AS (
    SELECT reviewer_id, reviewer_name, products_reviewed, avg_rating, total_helpful_votes,
           first_review_date, last_review_date,
           CAST(floor((epoch_us(last_review_date) - epoch_us(first_review_date)) / 86400000000.0)
                AS DOUBLE) AS reviewer_tenure_days,
           CASE WHEN products_reviewed > 10 THEN 'power_reviewer'
                WHEN products_reviewed > 3 THEN 'active_reviewer'
                ELSE 'casual_reviewer' END AS reviewer_type
    FROM (
        SELECT reviewer_id, reviewer_name,
               count(DISTINCT product_id) AS products_reviewed,
               avg(overall_rating) AS avg_rating,
               CAST(sum(helpful_vote) AS BIGINT) AS total_helpful_votes,
               min(review_time) AS first_review_date,
               max(review_time) AS last_review_date
        FROM fact_reviews GROUP BY reviewer_id, reviewer_name
    )
),
product_months AS (
    SELECT product_id, review_month, avg(overall_rating) AS month_avg,
           row_number() OVER (PARTITION BY product_id ORDER BY review_month DESC NULLS FIRST) AS rn,
           lead(avg(overall_rating)) OVER (PARTITION BY product_id
                                           ORDER BY review_month DESC NULLS FIRST) AS older_avg
    FROM fact_reviews GROUP BY product_id, review_month
),
product_analysis AS (
    SELECT f.product_id, f.product_category,
           count(*) AS review_count,
           avg(f.overall_rating) AS avg_rating,
           count(*) FILTER (WHERE f.sentiment = 'positive') AS positive_reviews,
           count(*) FILTER (WHERE f.sentiment = 'negative') AS negative_reviews,
           CAST(sum(f.helpful_vote) AS BIGINT) AS total_helpful_votes,
           min(f.review_time) AS first_review_date,
           max(f.review_time) AS last_review_date,
           avg(f.review_length) AS avg_review_length,
           CAST(count(*) FILTER (WHERE f.sentiment = 'positive') AS DOUBLE) / count(*) AS positive_review_ratio,
           CAST(count(*) FILTER (WHERE f.sentiment = 'negative') AS DOUBLE) / count(*) AS negative_review_ratio,
           CAST(sum(f.helpful_vote) AS DOUBLE) / count(*) AS avg_helpful_votes_per_review,
           any_value(m.month_avg) AS latest_month_rating,
           any_value(m.older_avg) AS previous_month_rating
    FROM fact_reviews f LEFT JOIN product_months m ON m.product_id = f.product_id AND m.rn = 1
    GROUP BY f.product_id, f.product_category
),
reviewer_figures AS (
    SELECT reviewer_id,
           count(DISTINCT product_id) AS unique_products_reviewed,
           count(*) AS total_reviews,
           avg(overall_rating) AS avg_rating,
           CAST(sum(helpful_vote) AS BIGINT) AS total_helpful_votes,
           avg(review_length) AS avg_review_length,
           min(review_time) AS first_review_date,
           max(review_time) AS last_review_date,
           CASE WHEN min(overall_rating) FILTER (WHERE helpful_vote IS NOT NULL AND overall_rating IS NOT NULL)
                     < max(overall_rating) FILTER (WHERE helpful_vote IS NOT NULL AND overall_rating IS NOT NULL)
                 AND min(helpful_vote) FILTER (WHERE helpful_vote IS NOT NULL AND overall_rating IS NOT NULL)
                     < max(helpful_vote) FILTER (WHERE helpful_vote IS NOT NULL AND overall_rating IS NOT NULL)
                THEN corr(CAST(helpful_vote AS DOUBLE), overall_rating) END AS rating_helpfulness_correlation,
           quantile_cont(helpful_vote, 0.5) AS median_helpful_votes
    FROM fact_reviews GROUP BY reviewer_id
),
reviewer_analysis AS (
    SELECT d.reviewer_id, d.reviewer_name, d.reviewer_type,
           r.unique_products_reviewed, r.total_reviews, r.avg_rating, r.total_helpful_votes,
           r.avg_review_length, r.first_review_date, r.last_review_date,
           r.rating_helpfulness_correlation,
           CAST(r.median_helpful_votes AS DOUBLE) AS median_helpful_votes,
           CAST(r.total_helpful_votes AS DOUBLE) / r.total_reviews AS avg_helpful_votes_per_review,
           CASE WHEN round(r.rating_helpfulness_correlation, 9) > 0.3 THEN 'high_impact'
                WHEN round(r.rating_helpfulness_correlation, 9) > 0.1 THEN 'medium_impact'
                ELSE 'low_impact' END AS reviewer_impact_category
    FROM dim_reviewers d JOIN reviewer_figures r ON d.reviewer_id = r.reviewer_id
)
