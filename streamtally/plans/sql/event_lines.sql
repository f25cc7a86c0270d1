-- Every event rendered as text, a null member as null.
SELECT event_id,
       'MyEvent{name=''' || coalesce(name, 'null') || ''', age=' || coalesce(CAST(age AS VARCHAR), 'null')
         || ', isSpecial=' || coalesce(CAST(is_special AS VARCHAR), 'null')
         || ', timestamp=' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || '}' AS line
FROM person_events
