SELECT b.bar_id, b.series_id, b.ts, b.close, r.close AS rate
FROM bars b
LEFT JOIN (SELECT ts::DATE AS rate_day, close FROM bars WHERE series_id = 1) r
  ON r.rate_day = CASE WHEN b.series_id NOT IN (1, 2) THEN b.ts::DATE END
