-- The ten most valuable users of each channel.
with counts as (
    select user_id, count(*) filter (event_type = 'purchase') as purchases, count(*) filter (event_type = 'refund') as refunds
    from ${amounts_to_euros}
    group by user_id
)
select channel, row_number() over (partition by channel order by ltv desc, user_id)::int as place,
    user_id, ltv, purchases, refunds
from ${closing_ltv} join counts using (user_id)
qualify place <= 10
