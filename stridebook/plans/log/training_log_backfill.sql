SELECT *, date_trunc('month', date)::DATE AS month_start FROM unlimited_log
