-- Every refund with the purchase that it names.
with events as ${stage_events}, money as ${converted_events}, matched as (
    select r.event_id, r.user_id, r.o_ts, r.refers_to_event_id, r.amount_in_euros,
        case when coalesce(r.refers_to_event_id, '') = '' then 'no_reference'
            when p.event_id is null then 'no_purchase'
            when p.user_id <> r.user_id then 'other_user'
            when r.o_ts < p.o_ts then 'before_purchase'
            else 'matched' end as outcome,
        p.user_id as purchase_user_id, p.o_ts as purchase_ts, p.amount_in_euros as purchase_in_euros
    from (select * from money where event_type = 'refund') r
    left join (select * from money where event_type = 'purchase' and event_id <> '') p on p.event_id = r.refers_to_event_id
    qualify row_number() over (
        partition by r.event_id, r.user_id, r.o_ts order by p.user_id = r.user_id desc, p.o_ts, p.user_id) = 1
)
select *, case when purchase_ts is not null
    then count(*) over (partition by refers_to_event_id, purchase_user_id, purchase_ts) end as refunds_of_purchase
from matched
