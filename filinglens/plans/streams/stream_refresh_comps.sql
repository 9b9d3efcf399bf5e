-- uses: comps_table
-- with: facts_with_deliveries as facts
FROM comps_table
