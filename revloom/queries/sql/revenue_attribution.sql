-- Purchases credited to the touches of the 168 hours before them.
with pairs as (
    select coalesce(t.channel, 'unknown') as channel, p.amount_in_euros as amount,
        row_number() over (purchase order by t.o_ts, t.channel) = 1 as is_first,
        row_number() over (purchase order by t.o_ts desc, t.channel) = 1 as is_last,
        count(*) over purchase as shares
    from (select * from ${amounts_to_euros} where event_type = 'purchase' and amount_in_euros is not null) p
    left join (select * from ${stage_events} where channel not in ('unknown', '')) t
        on t.user_id = p.user_id and t.o_ts between p.o_ts - interval 168 hour and p.o_ts
    window purchase as (partition by p.event_id, p.user_id, p.o_ts)
)
select channel,
    coalesce(sum(amount) filter (is_first), 0)::decimal(18,2) as first_touch_revenue,
    coalesce(sum(amount) filter (is_last), 0)::decimal(18,2) as last_touch_revenue,
    fsum(amount::double / shares) as linear_revenue
from pairs
group by channel
