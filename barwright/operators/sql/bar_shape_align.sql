WITH shaped AS (
    SELECT DISTINCT *, coalesce(len(bar_values), 0) NOT IN (5, 7) AS bad FROM loader_rows
), judged AS (
    SELECT *,
           CASE WHEN bad THEN 'bad_shape'
                WHEN bool_or(bad) OVER (PARTITION BY series_id) THEN 'batch_rejected'
                WHEN ts IS NULL THEN 'no_ts'
                ELSE 'accepted' END AS outcome
    FROM shaped
), cleaned AS (
    SELECT *, [CASE WHEN outcome = 'accepted' AND isfinite(x) THEN x END FOR x IN bar_values] AS v FROM judged
)
SELECT seq, series_id, ts, outcome, v[1] AS open, v[2] AS high, v[3] AS low, v[4] AS close, v[5] AS volume,
       v[6] AS close_change, v[7] AS close_change_pct
FROM cleaned
