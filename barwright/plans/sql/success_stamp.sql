-- uses: load_plan, counted_attempts
WITH successes AS (
    SELECT series_id, max(finished_at) AS succeeded_at
    FROM counted_attempts JOIN load_plan USING (series_id)
    WHERE succeeded AND route <> 'unknown'
    GROUP BY series_id
)
SELECT series_id, coalesce(succeeded_at, s.last_success) AS last_success, succeeded_at IS NOT NULL AS stamped,
       CASE WHEN coalesce(succeeded_at, s.last_success) IS NULL THEN 'initial' ELSE 'incremental' END AS next_mode
FROM series s LEFT JOIN successes USING (series_id)
