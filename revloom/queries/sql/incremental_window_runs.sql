-- Daily figures when each day holds what the last run covering it saw.
with raw_events as (
    select * from ${timed_events}
    where make_timestamp(epoch_us(loaded_at)) < case
        when instant < date '2026-01-11' then date '2026-01-12'
        when instant < date '2026-01-21' then date '2026-01-22'
        when instant < date '2026-01-31' then date '2026-02-01'
        else date '2026-02-11' end
)
select event_date, staged_events, active_users, new_users, gross_revenue, net_revenue from ${daily_event_figures}
