SELECT * FROM limited_log
