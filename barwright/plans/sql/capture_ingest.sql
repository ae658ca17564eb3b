-- uses: capture_tail, judged_points
SELECT series_id, capture_id, point_idx, ts, open, high, low, close, NULL::DOUBLE AS volume
FROM capture_tail JOIN judged_points USING (capture_id, point_idx)
WHERE reason IS NULL
