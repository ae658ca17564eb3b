-- uses: load_plan
SELECT p.series_id, c.capture_id, c.point_idx,
       row_number() OVER (PARTITION BY p.series_id, c.capture_id ORDER BY c.point_idx DESC) AS from_right,
       c.drawn, c.date_label, c.tooltip
FROM load_plan p
JOIN (SELECT DISTINCT * FROM captures) c ON p.symbol = c.symbol AND p.resolved_interval = c.interval_code
WHERE p.route = 'TE'
QUALIFY p.load_mode = 'initial' OR from_right <= 10
