SELECT bar_id, series_id, ts, close
FROM bars
WHERE ts IS NOT NULL AND series_id IN (SELECT series_id FROM series WHERE is_active)
