-- uses: load_plan, last_feed_deliveries
SELECT p.series_id, f.ts, f.open, f.high, f.low, f.close, f.volume
FROM load_plan p
JOIN last_feed_deliveries f
  ON p.symbol = f.symbol AND p.exchange = f.exchange AND p.resolved_interval = f.interval_code
WHERE p.route = 'TV'
