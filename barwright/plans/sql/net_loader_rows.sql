-- uses: bar_shape_align
SELECT series_id, ts, last(COLUMNS('^(open|high|low|close|volume)$') ORDER BY seq),
       first(COLUMNS('^close_change') ORDER BY seq)
FROM bar_shape_align
WHERE outcome = 'accepted'
GROUP BY series_id, ts
