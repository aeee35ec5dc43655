-- Every buyer's revenue up to each day.
with snapshots as (
    select user_id, d.event_date, sum(revenue)::decimal(18,2) as ltv
    from ${user_revenue} r join ${reporting_days} d on r.event_date <= d.event_date
    group by all
)
select user_id, coalesce(channel, 'unknown') as channel, event_date, ltv
from snapshots left join ${earliest_signups} using (user_id)
