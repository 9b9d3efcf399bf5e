-- uses: quarter_options
SELECT cik, line_name, period_end, r.val AS reported, d.val AS derived, r.val - d.val AS difference
FROM quarter_options r JOIN quarter_options d USING (cik, line_name, period_end)
WHERE r.basis = 'reported' AND d.basis = 'derived' AND abs(difference) > 0.01 * greatest(abs(r.val), abs(d.val))
