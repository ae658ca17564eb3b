-- uses: bars_upsert
SELECT * FROM bars_upsert UNION ALL SELECT * FROM bars WHERE series_id IS NULL OR ts IS NULL
