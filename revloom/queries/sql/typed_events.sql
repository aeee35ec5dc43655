-- Every raw event with its values read, before anything is dropped. Times are UTC.
select event_id, user_id, refers_to_event_id,
    coalesce(trim(acquisition_channel, ' '), 'unknown') as channel,
    event_type, page, schema_version,
    case when regexp_full_match(trim(amount, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        and isfinite(try_cast(amount as double)) then try_cast(amount as double) end as amount,
    coalesce(nullif(upper(trim(currency, ' ')), ''), 'USD') as currency,
    case when regexp_full_match(trim(tax, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        and isfinite(try_cast(tax as double)) then try_cast(tax as double) end as tax,
    case when regexp_full_match(trim(event_time, ' '),
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
        then timezone('UTC', try_cast(regexp_replace(regexp_replace(trim(event_time, ' '),
            '^(.{10})$', '\1 00:00:00'), '^(.{19}[.0-9]*)$', '\1Z') as timestamptz)) end as o_ts,
    o_ts::date as event_date,
    make_timestamp(epoch_us(loaded_at)) as loaded_at
from raw_events
