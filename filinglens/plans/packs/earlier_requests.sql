FROM pack_requests WHERE requested_at < TIMESTAMP '2025-01-01'
