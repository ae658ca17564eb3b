-- uses: true_changes
SELECT bar_id, series_id, ts, close, prev_close, close_change_pct FROM true_changes
