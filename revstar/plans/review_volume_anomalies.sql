-- Reviews per category and day against the mean and deviation of the 14 days before.
, daily AS (
    SELECT category, CAST(review_time AS DATE) AS day, count(*) AS reviews
    FROM reviews_raw WHERE review_time IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT category, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM daily GROUP BY category
),
figures AS (
    SELECT category, day, coalesce(reviews, 0) AS reviews, count(*) OVER before = 14 AS full_baseline,
           avg(coalesce(reviews, 0)) OVER before AS mean,
           CASE WHEN min(coalesce(reviews, 0)) OVER before = max(coalesce(reviews, 0)) OVER before THEN 0
                ELSE stddev_samp(coalesce(reviews, 0)) OVER before END AS spread
    FROM calendar LEFT JOIN daily USING (category, day)
    WINDOW before AS (PARTITION BY category ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT category, day, reviews, CASE WHEN full_baseline THEN mean END AS expected,
       CASE WHEN full_baseline THEN spread END AS deviation,
       CASE WHEN full_baseline THEN round((reviews - mean) / nullif(spread, 0), 9) END AS score,
       coalesce(full_baseline AND abs(round((reviews - mean) / nullif(spread, 0), 9)) > 3, false) AS anomaly
FROM figures
