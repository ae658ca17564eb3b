-- uses: keyed_bars
WITH RECURSIVE links AS (
    SELECT a.series_id, b.series_id AS other
    FROM keyed_bars a JOIN keyed_bars b USING (ts, open, high, low, close)
    WHERE a.high > a.low AND a.series_id <> b.series_id
    GROUP BY ALL
    HAVING count(*) >= 5
), reached AS (
    SELECT series_id, series_id AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (series_id) WHERE origin < other
), grouped AS (
    SELECT series_id, min(origin) AS group_id FROM reached GROUP BY series_id
)
SELECT series_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, n_links
FROM grouped JOIN (SELECT series_id, count(*) AS n_links FROM links GROUP BY series_id) USING (series_id)
