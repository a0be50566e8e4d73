SELECT * FROM sensor_messages WHERE value_raw IS NOT NULL
