-- uses: observations
SELECT delivery_id, cik, taxonomy, tag, unit, obs_pos, reason FROM observations WHERE reason IS NOT NULL
