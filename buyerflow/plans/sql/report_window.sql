SELECT * FROM txns WHERE created_at >= DATE '2024-01-01' AND created_at < DATE '2026-04-01'
