-- Daily control figures of the models that are made from events.
select event_date,
    coalesce(staged_events, 0) as staged_events,
    coalesce(active_users, 0) as active_users,
    coalesce(new_users, 0)::bigint as new_users,
    coalesce(ltv_rows, 0) as ltv_rows,
    gross_revenue, net_revenue, total_ltv
from ${reporting_days}
left join (select event_date, count(*) as staged_events from ${stage_events} group by all) using (event_date)
left join (
    select event_date, count(*) as active_users, sum(is_new_user) as new_users from ${daily_active_users} group by all
) using (event_date)
left join ${daily_revenue_gross} using (event_date)
left join ${daily_revenue_net} using (event_date)
left join (
    select event_date, count(*) as ltv_rows, sum(ltv)::decimal(18,2) as total_ltv from ${ltv_per_user} group by all
) using (event_date)
