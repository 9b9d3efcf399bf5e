FROM quote_snapshots WHERE fetched_at < TIMESTAMP '2025-01-01'
