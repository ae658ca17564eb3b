-- uses: load_plan
WITH pairs AS (
    SELECT series_id, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS gap_start, ts AS gap_end, resolved_interval,
           try_cast(rtrim(resolved_interval, 'H') AS BIGINT) * CASE WHEN resolved_interval LIKE '%H' THEN 60 ELSE 1 END AS n_minutes
    FROM bars JOIN load_plan USING (series_id)
    WHERE ts IS NOT NULL AND route <> 'unknown'
)
SELECT series_id, gap_start, gap_end, resolved_interval,
       CASE WHEN resolved_interval IN ('Day', '1d')
                THEN len([d FOR d IN range(gap_start::DATE + 1, gap_end::DATE, INTERVAL 1 DAY) IF isodow(d) <= 5])
            WHEN resolved_interval IN ('Week', '1w')
                THEN (date_trunc('week', gap_end)::DATE - date_trunc('week', gap_start)::DATE) // 7 - 1
            WHEN resolved_interval = 'Month' THEN date_diff('month', gap_start, gap_end) - 1
            WHEN gap_start::DATE = gap_end::DATE THEN (epoch_us(gap_end) - epoch_us(gap_start) - 1) // (n_minutes * 60000000)
       END AS n_missing
FROM pairs
WHERE n_missing > 0
