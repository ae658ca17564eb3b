WITH entries AS (
    SELECT *, min(log_id) FILTER (status <> 'ERROR') OVER (PARTITION BY series_ref ORDER BY log_id DESC) AS closed_by
    FROM run_log
    WHERE series_ref IS NOT NULL AND status IN ('SUCCESS', 'ERROR', 'FAILED')
)
SELECT min(log_id) AS first_log_id, series_ref, coalesce(any_value(status) FILTER (log_id = closed_by), 'OPEN') AS outcome,
       count(*) FILTER (status = 'ERROR') AS n_errors, min(created_at) AS started_at, max(created_at) AS ended_at,
       any_value(try_cast(regexp_extract(message, '^Inserted (\d{1,18}) rows$', 1) AS BIGINT))
           FILTER (status = 'SUCCESS') AS n_rows
FROM entries
GROUP BY series_ref, closed_by
