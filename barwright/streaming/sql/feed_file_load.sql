-- uses: usable_feed_rows
WITH landed AS (
    SELECT seq, landed_at::DATE AS landing_day, count(*) AS n_copies FROM feed GROUP BY ALL
)
SELECT landing_day, CASE WHEN seq % 2 = 0 THEN 'csv' ELSE 'json' END AS file_format,
       sum(n_copies)::BIGINT AS n_read, sum(n_copies - 1)::BIGINT AS n_repeats, count(*) - count(ts) AS n_quarantined,
       count(ts) AS n_loaded, count(close) AS n_closes, max(close) AS max_close, min(ts) AS first_ts, max(ts) AS last_ts
FROM landed LEFT JOIN usable_feed_rows USING (seq)
GROUP BY ALL
