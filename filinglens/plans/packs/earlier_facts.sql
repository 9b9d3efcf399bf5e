FROM facts WHERE filed < DATE '2025-01-01'
