SELECT * EXCLUDE (log_id, seq) FROM flight_cells
