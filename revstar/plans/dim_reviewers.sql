-- The reviewer dimension; its build-time stamp is left out of the comparison.
SELECT *, CAST(NULL AS TIMESTAMP) AS _loaded_at FROM dim_reviewers
