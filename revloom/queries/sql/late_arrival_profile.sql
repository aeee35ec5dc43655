-- Events by the days until their first copy was loaded.
with arrivals as (
    select event_type, (min(loaded_at)::date - event_date)::int as lag_days
    from ${clean_events}
    group by event_id, user_id, event_type, o_ts, event_date
)
select lag_days, count(*) as event_count, count(*) filter (event_type in ('purchase', 'refund')) as money_event_count,
    sum(count(*)) over (order by lag_days) / sum(count(*)) over () as share_arrived
from arrivals
group by lag_days
