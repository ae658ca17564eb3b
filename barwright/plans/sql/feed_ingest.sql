-- uses: load_plan, feed_normalize
WITH batch AS (
    SELECT p.series_id, f.*
    FROM load_plan p
    JOIN feed_normalize f ON p.symbol = f.symbol AND p.exchange = f.exchange AND p.resolved_interval = f.interval_code
    WHERE p.route = 'TV' AND f.ts IS NOT NULL
    QUALIFY dense_rank() OVER (PARTITION BY p.series_id ORDER BY f.ts DESC) <= p.depth
)
SELECT series_id, seq, ts, open, high, low, close, volume
FROM batch
QUALIFY bool_and(readable) OVER (PARTITION BY series_id)
