-- The days until each day's new users are worth their channel's spend.
with curves as (
    select first_event_date as event_date, s.channel, (d.event_date - first_event_date)::int as age,
        coalesce(sum(ltv), 0)::decimal(18,2) as worth
    from ${earliest_signups} s
    join ${users_first_event} using (user_id)
    join ${reporting_days} d on d.event_date >= first_event_date
    left join ${ltv_per_user} l on l.user_id = s.user_id and l.event_date = d.event_date
    group by all
), costs as (
    select event_date, channel, new_user_count, try_cast(spend::varchar as decimal(12,2))::decimal(18,2) as spend
    from ${cac_by_channel}
)
select event_date, channel, new_user_count, spend, arg_max(worth, age) as revenue_to_date,
    min(age) filter (worth >= spend) as payback_days
from costs join curves using (event_date, channel)
group by all
