-- uses: keyed_bars
WITH aged AS (
    SELECT series_id, ts, close, epoch(max(ts) OVER (PARTITION BY series_id) - ts) / 86400 AS age_days
    FROM keyed_bars
    WHERE close IS NOT NULL
), quotes AS (
    SELECT series_id, max(ts) AS newest_ts, arg_max(close, ts) AS newest,
           nullif(arg_max(close, ts) FILTER (age_days >= 7), 0) AS base_7,
           nullif(arg_max(close, ts) FILTER (age_days >= 30), 0) AS base_30,
           nullif(arg_max(close, ts) FILTER (age_days >= 365), 0) AS base_365
    FROM aged
    GROUP BY series_id
)
SELECT series_id, name, symbol, newest_ts AS ts, newest AS close, (newest - base_7) / base_7 * 100 AS pct_7d,
       (newest - base_30) / base_30 * 100 AS pct_30d, (newest - base_365) / base_365 * 100 AS pct_365d
FROM series LEFT JOIN quotes USING (series_id)
WHERE is_active
