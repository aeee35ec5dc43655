-- The subscriptions running on the cutoff, and whether they were canceled after it.
select subscription_id, user_id, exists (
    select 1 from ${stage_subscriptions} s
    where s.subscription_id = r.subscription_id and s.user_id = r.user_id
        and s.status = 'canceled' and s.event_date > r.date_day)::int as canceled
from ${running_subscriptions} r
where date_day = date '2026-01-27'
