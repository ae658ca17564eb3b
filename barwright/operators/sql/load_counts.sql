-- uses: load_plan, bar_shape_align, bars_upsert
WITH submitted AS (
    SELECT r.series_id, bool_or(outcome = 'bad_shape') AS rejected,
           count(*) FILTER (outcome = 'accepted') AS n_submitted,
           count(DISTINCT r.ts) FILTER (outcome = 'accepted' AND b.bar_id IS NULL) AS n_inserted,
           count(DISTINCT r.ts) FILTER (outcome = 'accepted' AND b.bar_id IS NOT NULL) AS n_updated
    FROM bar_shape_align r LEFT JOIN bars b USING (series_id, ts)
    GROUP BY r.series_id
), paired AS (
    SELECT series_id, close, lead(close) OVER w AS prev_close, row_number() OVER w AS recency
    FROM bars_upsert WINDOW w AS (PARTITION BY series_id ORDER BY ts DESC)
), refreshed AS (
    SELECT series_id, count(*) AS n_changes
    FROM paired JOIN load_plan USING (series_id)
    WHERE close IS NOT NULL AND prev_close <> 0 AND (load_mode = 'initial' OR recency <= 10)
    GROUP BY series_id
)
SELECT series_id, coalesce(rejected, false) AS rejected, coalesce(n_submitted, 0) AS n_submitted,
       coalesce(n_inserted, 0) AS n_inserted, coalesce(n_updated, 0) AS n_updated, coalesce(n_changes, 0) AS n_changes
FROM load_plan LEFT JOIN submitted USING (series_id) LEFT JOIN refreshed USING (series_id)
