-- uses: interval_resolve
SELECT series_id, symbol, exchange, last_success, route, resolved_interval,
       CASE WHEN last_success IS NULL THEN 'initial' ELSE 'incremental' END AS load_mode,
       CASE WHEN route = 'unknown' THEN NULL WHEN last_success IS NOT NULL THEN 10 WHEN route = 'TV' THEN 2000 END AS depth,
       CASE WHEN route = 'TE' THEN 'https://charts.example.invalid/' || symbol END AS locator,
       coalesce(retry_max, 3) AS retry_limit
FROM series JOIN interval_resolve USING (series_id)
WHERE is_active
