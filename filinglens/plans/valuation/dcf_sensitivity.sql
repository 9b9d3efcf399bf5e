-- uses: dcf_valuation, company_kpis, universe_multiples
WITH cells AS (
    SELECT *, unnest([200, 250, 300, 350, 400]) AS growth_bp
    FROM (
        SELECT cik, base_cash_flow, total_debt, cash, market_cap, unnest([800, 900, 1000, 1100, 1200]) AS wacc_bp
        FROM dcf_valuation JOIN company_kpis USING (cik) JOIN universe_multiples USING (cik)
    )
)
SELECT cik, wacc_bp, growth_bp,
       base_cash_flow * (list_sum([pow(1.06 / (1 + wacc), t) FOR t IN [1, 2, 3, 4, 5]])
                         + pow(1.06 / (1 + wacc), 5) * (1 + g) / (wacc - g)) AS dcf_ev,
       dcf_ev - coalesce(total_debt, 0) + coalesce(cash, 0) AS equity_value,
       CASE WHEN market_cap > 0 THEN equity_value / market_cap END AS value_to_market
FROM (SELECT *, wacc_bp / 10000 AS wacc, growth_bp / 10000 AS g FROM cells)
