-- uses: true_changes
SELECT bar_id, series_id, ts, close_change, close_change_pct
FROM true_changes
WHERE close_change IS NOT NULL AND close_change_pct IS NOT NULL
