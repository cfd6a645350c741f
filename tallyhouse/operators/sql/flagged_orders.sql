SELECT * EXCLUDE (standing_count, flag_count) FROM flag_tallies WHERE flag_count > 0
