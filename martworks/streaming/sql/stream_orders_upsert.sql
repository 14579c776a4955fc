SELECT * EXCLUDE (channel) FROM last_deliveries
