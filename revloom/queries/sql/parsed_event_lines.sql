-- The top-level fields of every event line that is not blank.
with lines as (
    select file_name, case when json_valid(raw_line) then if(json_type(raw_line) = 'OBJECT', raw_line, null) end as object
    from event_lines
    where regexp_matches(raw_line, '\S')
)
select file_name,
    object ->> 'event_id' as event_id,
    object ->> 'user_id' as user_id,
    object ->> 'refers_to_event_id' as refers_to_event_id,
    object ->> 'acquisition_channel' as acquisition_channel,
    object ->> 'event_type' as event_type,
    object ->> 'page' as page,
    object ->> 'schema_version' as schema_version,
    object ->> 'amount' as amount,
    object ->> 'currency' as currency,
    object ->> 'tax' as tax,
    object ->> 'timestamp' as event_time,
    object ->> 'device' as device,
    object ->> 'campaign' as campaign,
    object is null as is_corrupt
from lines
