SELECT * FROM daily_summary JOIN daily_flag_counts USING (date)
