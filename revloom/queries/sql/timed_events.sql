-- The stored raw events, with the instant that each names.
select *,
    case when regexp_full_match(trim(event_time, ' '),
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
        then timezone('UTC', try_cast(regexp_replace(regexp_replace(trim(event_time, ' '),
            '^(.{10})$', '\1 00:00:00'), '^(.{19}[.0-9]*)$', '\1Z') as timestamptz)) end as instant
from main.raw_events
