-- Trials by the first later record that is active or canceled.
with records as materialized ${stage_subscriptions}, trials as (
    select * from records where status = 'trialing'
    qualify row_number() over (partition by subscription_id, user_id order by created_at) = 1
), outcomes as (
    select date_trunc('week', t.event_date)::date as trial_week, t.plan_id, r.status,
        (epoch_us(r.created_at) - epoch_us(t.created_at)) / 86400e6 as days
    from trials t left join records r on r.subscription_id = t.subscription_id and r.user_id = t.user_id
        and r.created_at > t.created_at and r.status in ('active', 'canceled')
    qualify row_number() over (partition by t.subscription_id, t.user_id order by r.created_at, r.status) = 1
)
select trial_week, plan_id, count(*) as trials,
    count(*) filter (status = 'active') as converted,
    count(*) filter (status = 'canceled') as lost,
    count(*) filter (status is null) as undecided,
    converted / nullif(count(status), 0) as conversion,
    avg(days) filter (status = 'active') as mean_days_to_convert
from outcomes
group by trial_week, plan_id
