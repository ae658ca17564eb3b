-- uses: true_changes
SELECT bar_id, series_id, ts, close, prev_close, close_change FROM true_changes
