-- The raw events that staging drops, or whose money it cannot read.
with judged as (
    select * exclude (instant) replace (make_timestamp(epoch_us(loaded_at)) as loaded_at), case
        when event_id is null then 'no_event_id'
        when user_id is null then 'no_user_id'
        when instant is null then 'bad_time'
        when instant::date not between date '2026-01-01' and date '2026-02-10' then 'outside_window'
        when coalesce(event_type, '') not in ('purchase', 'refund') then null
        when amount is null then 'no_amount'
        when not regexp_full_match(trim(amount, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            or isfinite(try_cast(amount as double)) is not true then 'bad_amount'
        when tax is not null and (not regexp_full_match(trim(tax, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            or isfinite(try_cast(tax as double)) is not true) then 'bad_tax' end as fault
    from ${timed_events}
)
select *, fault not in ('no_amount', 'bad_amount', 'bad_tax') as is_dropped, loaded_at::date as load_date
from judged
where fault is not null
