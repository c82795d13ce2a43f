SELECT * FROM health_stats
