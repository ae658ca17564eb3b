-- uses: prev_close
SELECT *,
       CASE WHEN p.prev_close <> 0 THEN round_even((close - p.prev_close) * 1e6, 0) / 1e6 + 0.0 END AS close_change,
       round_even((close - p.prev_close) / nullif(p.prev_close, 0) * 100 * 1e6, 0) / 1e6 + 0.0 AS close_change_pct
FROM prev_close p
