SELECT * FROM txns WHERE created_at >= DATE '2023-12-01' AND created_at < DATE '2026-05-01'
