-- The standard lines with their tags, best first.
SELECT line_name, 'us-gaap' AS taxonomy, unnest(tags) AS tag, (generate_subscripts(tags, 1) - 1)::INT AS tag_rank
FROM (VALUES
    ('revenue', ['Revenues', 'SalesRevenueNet']),
    ('cogs', ['CostOfRevenue', 'CostOfGoodsAndServicesSold']),
    ('sga', ['SellingGeneralAndAdministrativeExpense']),
    ('da', ['DepreciationDepletionAndAmortization', 'DepreciationAndAmortization']),
    ('operating_income', ['OperatingIncomeLoss']),
    ('net_income', ['NetIncomeLoss']),
    ('interest_expense', ['InterestExpense']),
    ('income_tax', ['IncomeTaxExpenseBenefit']),
    ('capex', ['PaymentsToAcquirePropertyPlantAndEquipment', 'PaymentsToAcquireProductiveAssets']),
    ('cash', ['CashAndCashEquivalentsAtCarryingValue']),
    ('total_debt', ['DebtCurrent', 'LongTermDebtCurrent', 'LongTermDebtNoncurrent'])
) AS lines (line_name, tags)
