-- Daily purchases by the buyer's latest subscription record.
with purchases as (
    select p.*, s.created_at is not null as has_record, plan_id, status
    from (select * from ${amounts_to_euros} where event_type = 'purchase') p
    left join ${stage_subscriptions} s on s.user_id = p.user_id and s.created_at <= p.o_ts
    qualify row_number() over (partition by event_id, p.user_id, o_ts order by created_at desc, subscription_id, status) = 1
)
select event_date, has_record, plan_id, status, count(*) as purchases, count(distinct user_id) as buyers,
    coalesce(sum(amount_in_euros), 0)::decimal(18,2) as gross_revenue
from purchases
group by all
