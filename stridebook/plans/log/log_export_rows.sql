SELECT * FROM exported_log
