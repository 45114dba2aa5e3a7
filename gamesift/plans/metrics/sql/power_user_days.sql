SELECT DISTINCT distinct_id, event_date, events_that_day AS event_count FROM {{engaged_events}} WHERE event_count > 100
