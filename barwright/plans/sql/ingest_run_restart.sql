-- uses: load_plan, source_adapters, ingest_run
WITH planned AS (
    SELECT *, series_id IN (SELECT series_id FROM source_adapters) AS loaded, route <> 'unknown' AND retry_limit >= 1 AS tries
    FROM load_plan
), stored AS (
    SELECT series_id, count(*) AS n_bars, count(close_change) AS n_with_change FROM ingest_run GROUP BY series_id
)
SELECT series_id, CASE WHEN loaded THEN TIMESTAMP '2024-02-01' ELSE last_success END AS last_success,
       loaded::BIGINT AS n_success, (tries AND NOT loaded)::BIGINT AS n_error,
       (NOT tries OR (NOT loaded AND retry_limit = 1))::BIGINT AS n_failed,
       coalesce(n_bars, 0) AS n_bars, coalesce(n_with_change, 0) AS n_with_change
FROM planned LEFT JOIN stored USING (series_id)
