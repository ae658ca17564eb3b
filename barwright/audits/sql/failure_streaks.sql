WITH entries AS (
    SELECT *, min(log_id) FILTER (status = 'SUCCESS') OVER (PARTITION BY series_ref ORDER BY log_id DESC) AS ended_by
    FROM run_log
    WHERE series_ref IS NOT NULL
)
SELECT min(f.log_id) AS first_log_id, f.series_ref, count(*) AS n_failed, first(f.created_at ORDER BY f.log_id) AS started_at,
       s.created_at AS recovered_at, ended_by IS NULL AS ongoing
FROM entries f LEFT JOIN run_log s ON s.log_id = f.ended_by
WHERE f.status = 'FAILED'
GROUP BY f.series_ref, ended_by, s.created_at
