-- Every JSON-object line with a user id, parsed with the loader's defaults.
SELECT source_path, line_no, user_id AS review_id, asin, parent_asin, user_id, reviewer_name,
       review_text, overall_rating, summary, unix_review_time, review_time, helpful_vote,
       verified_purchase, images
FROM parsed_lines
