-- Reviewer mart rows per activity tier and impact tier.
SELECT reviewer_type, reviewer_impact_category, count(*) AS reviewers
FROM reviewer_analysis GROUP BY reviewer_type, reviewer_impact_category
