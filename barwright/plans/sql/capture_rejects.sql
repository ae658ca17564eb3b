-- uses: judged_points
SELECT capture_id, point_idx, symbol, interval_code, reason, date_label, tooltip FROM judged_points WHERE reason IS NOT NULL
