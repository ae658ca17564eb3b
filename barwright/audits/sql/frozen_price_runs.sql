-- uses: keyed_bars
WITH numbered AS (
    SELECT *, ts = max(ts) OVER (PARTITION BY series_id) AS is_newest,
           row_number() OVER (PARTITION BY series_id ORDER BY ts)
           - row_number() OVER (PARTITION BY series_id, close ORDER BY ts) AS island
    FROM keyed_bars
)
SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_bars, close, bool_or(is_newest) AS ongoing
FROM numbered
WHERE close IS NOT NULL
GROUP BY series_id, close, island
HAVING count(*) >= 5
