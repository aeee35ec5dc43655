-- The figures of one build from all that the last run saw, and the last run that reached back to each day.
with raw_events as (select * from main.raw_events where make_timestamp(epoch_us(loaded_at)) < date '2026-03-01'),
reach as (
    select least(min(event_date), date '2026-02-01') as first_stale_day
    from ${clean_events}
    where loaded_at >= date '2026-02-01'
)
select event_date, staged_events, active_users, new_users, net_revenue, total_ltv,
    if(event_date >= (select first_stale_day from reach), date '2026-03-01', date '2026-02-01') as last_built_on
from ${daily_event_figures}
