WITH spans AS (
    SELECT series_id, count(ts) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts FROM bars GROUP BY series_id
), last_logged AS (
    SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY series_ref ORDER BY log_id DESC) = 1
)
SELECT series_id, coalesce(n_bars, 0) AS n_bars, first_ts, last_ts,
       (epoch_us(max(last_success) OVER ()) - epoch_us(last_success)) // 3600000000 AS hours_behind,
       status AS last_status, message AS last_message
FROM series LEFT JOIN spans USING (series_id) LEFT JOIN last_logged ON series_ref = series_id::VARCHAR
WHERE is_active
