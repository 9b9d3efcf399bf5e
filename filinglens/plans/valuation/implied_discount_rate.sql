-- uses: dcf_valuation, universe_multiples
-- Scales the rate's excess over terminal growth by model value over market value until it stands still.
WITH RECURSIVE guesses AS (
    SELECT cik, base_cash_flow, ev, 0.07::DOUBLE AS excess, 0 AS step
    FROM dcf_valuation JOIN universe_multiples USING (cik)
    WHERE base_cash_flow > 0 AND ev > 0
    UNION ALL
    SELECT cik, base_cash_flow, ev,
           base_cash_flow / ev * (excess * list_sum([pow(1.06 / (1.03 + excess), t) FOR t IN [1, 2, 3, 4, 5]])
                                  + pow(1.06 / (1.03 + excess), 5) * 1.03),
           step + 1
    FROM guesses
    WHERE step < 30
)
SELECT cik, base_cash_flow, ev, 0.03 + excess AS implied_wacc FROM guesses WHERE step = 30
