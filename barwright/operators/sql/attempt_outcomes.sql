-- uses: load_plan, counted_attempts
WITH tried AS (
    SELECT * FROM counted_attempts WHERE series_id IN (SELECT series_id FROM load_plan WHERE route <> 'unknown')
), worded AS (
    SELECT run_id, series_id, attempt, CASE WHEN succeeded THEN 'SUCCESS' ELSE 'ERROR' END AS status,
           CASE WHEN succeeded THEN 'Inserted ' || n_rows || ' rows'
                ELSE 'Attempt ' || attempt || '/' || retry_limit || ': ' || coalesce(error_text, 'no data to insert')
           END AS message
    FROM tried
    UNION ALL
    SELECT run_id, series_id, 0, 'FAILED', 'Max retries reached'
    FROM tried WHERE NOT succeeded GROUP BY run_id, series_id, retry_limit HAVING count(*) = retry_limit
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT run_id) FROM attempts)), series_id, 0, 'FAILED',
           CASE WHEN route = 'unknown' THEN 'Unknown source ''' || source || '''' ELSE 'Max retries reached' END
    FROM load_plan JOIN series USING (series_id)
    WHERE route = 'unknown' OR retry_limit < 1
)
SELECT run_id, series_id, attempt, status, left(message, 2000) AS message FROM worded
