-- The revenue of the first week and of the next three, for users who have had all four.
select user_id,
    coalesce(sum(revenue) filter (event_date - signup_date between 0 and 6), 0)::decimal(18,2) as early_revenue,
    coalesce(sum(revenue) filter (event_date - signup_date between 7 and 27), 0)::decimal(18,2) as later_revenue
from ${earliest_signups} left join ${user_revenue} using (user_id)
where signup_date <= date '2026-01-14'
group by user_id
