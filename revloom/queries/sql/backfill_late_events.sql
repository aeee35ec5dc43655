-- Daily figures of a first build, and after the days from 2026-01-22 on were built again.
with first_build as (
    with raw_events as (select * from main.raw_events where make_timestamp(epoch_us(loaded_at)) < date '2026-02-01')
    select * from ${daily_event_figures} where event_date < date '2026-02-01'
), backfilled as (
    with raw_events as (
        select * from ${timed_events}
        where make_timestamp(epoch_us(loaded_at)) < date '2026-02-01'
            or instant >= date '2026-01-22'
    )
    select * from ${daily_event_figures}
)
select event_date,
    coalesce(b.active_users, 0) as active_users_before, a.active_users as active_users_after,
    b.net_revenue as net_revenue_before, a.net_revenue as net_revenue_after,
    b.total_ltv as total_ltv_before, a.total_ltv as total_ltv_after
from backfilled a left join first_build b using (event_date)
