-- Keys on two or more loadable lines, with the winning line.
SELECT category, user_id AS review_id, count(*) AS lines,
       first(source_path ORDER BY load_order, line_no) AS winner_path,
       first(line_no ORDER BY load_order, line_no) AS winner_line_no,
       count(DISTINCT review_text) + max(CASE WHEN review_text IS NULL THEN 1 ELSE 0 END)
           AS distinct_texts
FROM loaded_lines GROUP BY category, user_id HAVING count(*) >= 2
