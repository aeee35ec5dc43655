-- Distinct users in the 1, 7 and 28 days that end on each day.
select d.event_date,
    count(distinct user_id) filter (a.event_date = d.event_date) as dau,
    count(distinct user_id) filter (a.event_date > d.event_date - 7) as wau,
    count(distinct user_id) as mau,
    dau / nullif(mau, 0) as stickiness
from ${reporting_days} d left join ${daily_active_users} a on a.event_date between d.event_date - 27 and d.event_date
group by d.event_date
