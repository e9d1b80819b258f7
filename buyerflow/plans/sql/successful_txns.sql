SELECT * FROM txns WHERE status = 'SUCCESS'
