WITH errors AS (
    SELECT exchange, series_id, l.created_at AS logged_at,
           l.created_at - lag(l.created_at) OVER (PARTITION BY exchange ORDER BY l.created_at) > INTERVAL 5 MINUTE AS after_gap
    FROM run_log l JOIN series ON series_ref = series_id::VARCHAR
    WHERE status = 'ERROR' AND l.created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY exchange ORDER BY logged_at) AS burst_no FROM errors
)
SELECT exchange, min(logged_at) AS burst_start, max(logged_at) AS burst_end, count(*) AS n_errors,
       count(DISTINCT series_id) AS n_series
FROM numbered
GROUP BY exchange, burst_no
HAVING count(*) >= 3
