-- uses: load_plan, feed_ingest, capture_ingest
WITH delivered AS (
    SELECT * FROM feed_ingest UNION ALL BY NAME SELECT * FROM capture_ingest
)
SELECT series_id, ts, route, count(*) OVER (PARTITION BY series_id, ts) AS n_deliveries, open, high, low, close, volume
FROM delivered JOIN load_plan USING (series_id)
WHERE retry_limit >= 1
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY seq DESC, capture_id DESC, point_idx DESC) = 1
