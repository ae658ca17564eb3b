-- uses: load_plan, judged_points
SELECT series_id, ts, capture_id, point_idx, open, high, low, close
FROM load_plan p JOIN judged_points c ON p.symbol = c.symbol AND p.resolved_interval = c.interval_code
WHERE route = 'TE' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY capture_id DESC, point_idx DESC) = 1
