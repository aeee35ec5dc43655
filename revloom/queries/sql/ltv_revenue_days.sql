-- Each user's running value on the days with a purchase or refund.
select user_id, event_date, revenue,
    sum(revenue) over history::decimal(18,2) as ltv,
    coalesce(lead(event_date) over history - 1, date '9999-12-31') as valid_to
from (select user_id, event_date, sum(revenue)::decimal(18,2) as revenue from ${user_revenue} group by all)
window history as (partition by user_id order by event_date)
