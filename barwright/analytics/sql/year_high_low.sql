-- uses: keyed_bars
SELECT series_id, ts, count(*) OVER w AS n_prior, max(high) OVER w AS prior_high, min(low) OVER w AS prior_low,
       coalesce(high > prior_high, false) AS new_high, coalesce(low < prior_low, false) AS new_low
FROM keyed_bars
WINDOW w AS (PARTITION BY series_id ORDER BY ts
             RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
