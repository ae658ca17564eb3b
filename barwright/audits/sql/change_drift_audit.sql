-- uses: change_writeback, true_changes
WITH judged AS (
    SELECT t.series_id, t.ts,
           CASE WHEN t.close_change IS NULL AND coalesce(b.close_change, b.close_change_pct) IS NULL THEN NULL
                WHEN t.close_change IS NULL THEN 'unfounded'
                WHEN b.close_change IS NULL OR b.close_change_pct IS NULL THEN 'missing'
                WHEN abs(b.close_change - t.close_change) <= 1e-9 AND abs(b.close_change_pct - t.close_change_pct) <= 1e-9
                    THEN 'right'
                ELSE 'wrong' END AS verdict
    FROM true_changes t JOIN change_writeback b USING (bar_id)
)
SELECT series_id, count(*) AS n_bars, count(*) FILTER (verdict = 'right') AS n_right,
       count(*) FILTER (verdict = 'missing') AS n_missing, count(*) FILTER (verdict = 'wrong') AS n_wrong,
       count(*) FILTER (verdict = 'unfounded') AS n_unfounded, max(ts) FILTER (verdict <> 'right') AS last_bad_ts
FROM judged
GROUP BY series_id
