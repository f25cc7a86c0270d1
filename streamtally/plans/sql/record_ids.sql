-- The id of every event.
SELECT event_id FROM person_events
