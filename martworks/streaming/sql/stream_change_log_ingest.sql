SELECT * EXCLUDE (event_time, amount) REPLACE (event_time AS event_timestamp) FROM change_events
