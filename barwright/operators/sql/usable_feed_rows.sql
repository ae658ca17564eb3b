-- uses: feed_normalize
SELECT * EXCLUDE (readable) FROM feed_normalize WHERE readable AND ts IS NOT NULL
