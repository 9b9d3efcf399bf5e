-- uses: statement_lines
FROM (SELECT cik, period_type, period_end, line_name, val FROM statement_lines)
PIVOT (
    max(val) FOR line_name IN ('revenue', 'cogs', 'sga', 'da', 'operating_income', 'net_income',
                               'interest_expense', 'income_tax', 'capex', 'cash', 'total_debt')
)
