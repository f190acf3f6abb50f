-- The reviewer_analysis model.
SELECT * FROM reviewer_analysis
