-- Per run: model and test counters and the overall status.
SELECT run_id,
       CASE WHEN models_errored > 0 OR tests_failed > 0 THEN 'error' ELSE 'success' END AS status,
       models_run, models_skipped, models_errored, tests_run, tests_failed
FROM (
    SELECT run_id,
           CAST(count(*) FILTER (WHERE resource_type = 'model' AND status = 'success') AS INTEGER) AS models_run,
           CAST(count(*) FILTER (WHERE resource_type = 'model' AND status = 'skipped') AS INTEGER) AS models_skipped,
           CAST(count(*) FILTER (WHERE resource_type = 'model' AND status = 'error') AS INTEGER) AS models_errored,
           CAST(count(*) FILTER (WHERE resource_type = 'test' AND status IN ('pass', 'fail')) AS INTEGER) AS tests_run,
           CAST(count(*) FILTER (WHERE resource_type = 'test' AND status = 'fail') AS INTEGER) AS tests_failed
    FROM (SELECT DISTINCT * FROM run_results) GROUP BY run_id
)
