-- uses: source_route
WITH entries AS (
    SELECT strftime(created_at, '%Y-%m-%d') AS on_day, coalesce(route, 'unregistered') AS on_route, status, series_ref
    FROM run_log LEFT JOIN source_route ON series_ref = series_id::VARCHAR
    WHERE created_at IS NOT NULL AND status IN ('SUCCESS', 'ERROR', 'FAILED')
)
SELECT coalesce(on_day, 'all') AS log_day, coalesce(on_route, 'all') AS route,
       count(*) FILTER (status = 'SUCCESS') AS n_success, count(*) FILTER (status = 'ERROR') AS n_error,
       count(*) FILTER (status = 'FAILED') AS n_failed, count(DISTINCT series_ref) AS n_series,
       n_success / nullif(n_success + n_failed, 0) AS success_rate
FROM entries
GROUP BY CUBE (on_day, on_route)
