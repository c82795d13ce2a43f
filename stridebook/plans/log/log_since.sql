SELECT * FROM limited_log WHERE date >= DATE '2025-01-01'
