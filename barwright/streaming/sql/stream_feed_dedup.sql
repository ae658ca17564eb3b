-- uses: usable_feed_rows
SELECT DISTINCT * EXCLUDE (seq) FROM usable_feed_rows
