-- One clean row per event id, user, type and instant.
select * exclude (loaded_at) from ${clean_events}
qualify row_number() over (
    partition by event_id, user_id, event_type, o_ts
    order by refers_to_event_id, channel, page, schema_version, amount, currency, tax) = 1
