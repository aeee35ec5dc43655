-- Every user under the least user that links lead to.
with recursive events as materialized ${stage_events}, records as materialized ${stage_subscriptions}, links as (
    select a.user_id as one, b.user_id as other from records a join records b using (subscription_id)
    union
    select r.user_id, p.user_id from events r join events p on r.refers_to_event_id = p.event_id
    where r.event_type = 'refund' and p.event_type = 'purchase' and p.event_id <> ''
), edges as materialized (
    select one, other from links union select other, one from links
), reached (user_id, origin) as (
    select user_id, user_id from (select user_id from events union select user_id from records)
    union
    select other, origin from reached join edges on one = user_id where origin < other
), members as (
    select user_id, min(origin) as group_id from reached group by user_id
)
select user_id, group_id, count(*) over customer as group_size,
    coalesce(sum(ltv) over customer, 0)::decimal(18,2) as group_ltv
from members left join ${closing_ltv} using (user_id)
window customer as (partition by group_id)
