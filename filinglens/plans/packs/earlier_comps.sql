-- uses: current_comps
-- with: earlier_facts as facts, earlier_quotes as quote_snapshots, earlier_requests as pack_requests
FROM current_comps
