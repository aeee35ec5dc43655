-- Recurring revenue in euros per day and plan.
with rated as (
    select s.*, r.rate
    from (select * from ${running_subscriptions} semi join ${date_spine} using (date_day)) s
    asof left join (select * from ${euro_rates} where currency <> '') r
        on r.currency = s.currency and s.date_day >= r.rate_date
), priced as (
    select date_day, plan_id,
        case when currency = 'EUR' then try_cast(price::varchar as decimal(12,2))
            else try_cast(round(try_cast(price::varchar as decimal(12,2))::decimal(24,2)
                * try_cast(rate::varchar as decimal(12,6)), 2) as decimal(12,2)) end as euros
    from rated
)
select date_day, plan_id, count(*) as subscriptions, coalesce(sum(euros), 0)::decimal(18,2) as mrr_in_euros,
    count(*) - count(euros) as unconverted
from priced
group by date_day, plan_id
