-- uses: statement_lines, latest_per_end
SELECT cik, period_type, period_end, unit, line.val AS mapped_debt,
       coalesce(max(part.val) FILTER (part.tag = 'DebtCurrent'),
                max(part.val) FILTER (part.tag = 'LongTermDebtCurrent')) AS current_debt,
       max(part.val) FILTER (part.tag = 'LongTermDebtNoncurrent') AS noncurrent_debt,
       coalesce(current_debt, 0) + coalesce(noncurrent_debt, 0) AS summed_debt,
       summed_debt - line.val AS left_out
FROM statement_lines line JOIN latest_per_end part USING (cik, period_type, period_end, unit)
WHERE line_name = 'total_debt' AND taxonomy = 'us-gaap'
GROUP BY cik, period_type, period_end, unit, line.val
