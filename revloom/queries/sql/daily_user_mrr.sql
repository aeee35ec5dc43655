-- Each user's recurring revenue per currency on every day, beside that of the day before.
with paid as (
    select date_day, user_id, currency, sum(try_cast(price::varchar as decimal(12,2))) as mrr
    from ${running_subscriptions}
    where price > 0
    group by all
), dense as (
    select d.event_date as date_day, u.user_id, u.currency, coalesce(mrr, 0) as mrr
    from (select distinct user_id, currency from paid) u
    join ${reporting_days} d on true
    left join paid p on p.date_day = d.event_date and p.user_id = u.user_id and p.currency is not distinct from u.currency
)
select *, coalesce(lag(mrr) over history, 0) as before,
    coalesce(max(mrr) over (history rows between unbounded preceding and 1 preceding), 0) > 0 as paid_earlier
from dense
window history as (partition by user_id, currency order by date_day)
