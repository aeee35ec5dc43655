-- Paid subscriptions that share a day with others of their user.
with paid as (select * from ${merge_subscriptions} where price > 0 and start_date <= end_date)
select a.subscription_id, a.user_id, a.start_date, a.end_date, count(*) as overlap_count,
    min(greatest(a.start_date, b.start_date)) as first_shared_day
from paid a join paid b
    on a.user_id = b.user_id and a.subscription_id <> b.subscription_id
    and a.start_date <= b.end_date and b.start_date <= a.end_date
group by all
