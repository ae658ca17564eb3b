WITH lowered AS (
    SELECT *, translate(regexp_replace(coalesce(message, ''), '^Attempt \d+/\d+: ', ''),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS cause
    FROM run_log
    WHERE status = 'ERROR'
)
SELECT trim(regexp_replace(regexp_replace(cause, '\d+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS signature,
       count(*) AS n_rows, count(DISTINCT series_ref) AS n_series, min(created_at) AS first_seen,
       max(created_at) AS last_seen, min(log_id) AS example_log_id
FROM lowered
GROUP BY ALL
