-- For each event id, the latest row of the last delivery that held it.
with delivered as (
    select * exclude (loaded_at),
        case when loaded_at < date '2026-01-15' then 1 when loaded_at < date '2026-02-01' then 2 else 3 end as delivery
    from ${clean_events}
    qualify row_number() over (
        partition by delivery, event_id, user_id, event_type, o_ts
        order by refers_to_event_id, channel, page, schema_version, amount, currency, tax) = 1
)
select * from delivered
qualify row_number() over (partition by event_id order by delivery desc, o_ts desc, user_id, event_type) = 1
