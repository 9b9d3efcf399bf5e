-- uses: observations
SELECT * EXCLUDE (fetched_at, reason) FROM observations
