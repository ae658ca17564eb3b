-- uses: landed_bars
SELECT * FROM landed_bars ANTI JOIN bars USING (series_id, ts)
