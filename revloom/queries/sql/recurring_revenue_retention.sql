-- Each day's recurring revenue of the customers won so far, against what they started with.
with days as materialized ${daily_user_mrr}, customers as (
    select user_id, currency, min(date_day) as won_on, arg_min(mrr, date_day) as start
    from days where mrr > 0 group by all
)
select date_trunc('week', won_on)::date as cohort_week, c.currency, date_day,
    count(*) as customers, count(*) filter (d.mrr > 0) as paying_customers,
    sum(start)::decimal(18,2) as starting_mrr, sum(d.mrr)::decimal(18,2) as mrr,
    sum(least(d.mrr, start))::decimal(18,2) as retained_mrr,
    sum(d.mrr) / sum(start) as net_retention, sum(least(d.mrr, start)) / sum(start) as gross_retention
from customers c join days d on d.user_id = c.user_id and d.currency is not distinct from c.currency
where date_day >= won_on and date_day in ${date_spine}
group by all
