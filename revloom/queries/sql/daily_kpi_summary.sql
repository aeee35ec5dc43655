-- Activity, buyers, revenue and spend of every day.
with days as (
    select event_date, active_users, new_users,
        coalesce(paying_users, 0) as paying_users,
        coalesce(gross_revenue, 0)::decimal(18,2) as gross_revenue,
        coalesce(net_revenue, 0)::decimal(18,2) as net_revenue,
        coalesce(spend, 0)::decimal(18,2) as spend
    from ${daily_event_figures}
    left join (
        select event_date, count(distinct user_id) as paying_users
        from ${amounts_to_euros} where event_type = 'purchase' group by all
    ) using (event_date)
    left join (
        select event_date, sum(try_cast(spend::varchar as decimal(12,2))) as spend from ${cac_by_channel} group by all
    ) using (event_date)
)
select *,
    net_revenue::double / nullif(active_users, 0) as revenue_per_active_user,
    spend::double / nullif(new_users, 0) as blended_cac,
    sum(net_revenue) over (order by event_date)::decimal(18,2) as net_revenue_to_date
from days
