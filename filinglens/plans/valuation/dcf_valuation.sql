-- uses: company_kpis, trailing_values
WITH outflows AS (
    SELECT cik, sum(val) AS paid FROM trailing_values WHERE line_name IN ('capex', 'income_tax') GROUP BY cik
)
SELECT cik, ttm_ebitda - coalesce(paid, 0) AS base_cash_flow,
       base_cash_flow * list_sum([pow(1.06, t) / pow(1.10, t) FOR t IN [1, 2, 3, 4, 5]]) AS pv_flows,
       base_cash_flow * pow(1.06, 5) * 1.03 / 0.07 / pow(1.10, 5) AS pv_terminal,
       pv_flows + pv_terminal AS dcf_ev,
       dcf_ev - coalesce(total_debt, 0) + coalesce(cash, 0) AS equity_value
FROM company_kpis LEFT JOIN outflows USING (cik)
WHERE ttm_ebitda IS NOT NULL
