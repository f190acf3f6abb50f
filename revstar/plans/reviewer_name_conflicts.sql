-- Reviewers seen under two or more names, NULL counting as a name.
SELECT reviewer_id, names, reviews FROM (
    SELECT reviewer_id,
           count(DISTINCT reviewer_name) + max(CASE WHEN reviewer_name IS NULL THEN 1 ELSE 0 END) AS names,
           count(*) AS reviews
    FROM fact_reviews GROUP BY reviewer_id
) WHERE names >= 2
