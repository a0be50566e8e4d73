SELECT * FROM byte_lists WHERE starts_with(topic, 'can/') AND len(data) = 8
