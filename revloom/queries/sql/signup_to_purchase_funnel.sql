-- Signups, buyers and repeat buyers per channel, with the median wait.
with users as (
    select s.channel, (epoch_us(min(o_ts)) - epoch_us(signup_ts)) // 1000000 as seconds, max(o_ts) > min(o_ts) as repeated
    from ${earliest_signups} s
    left join (select * from ${stage_events} where event_type = 'purchase') p on p.user_id = s.user_id and o_ts >= signup_ts
    group by s.user_id, s.channel, signup_ts
)
select channel, count(*) as signups, count(seconds) as buyers, count(*) filter (repeated) as repeat_buyers,
    buyers / signups as conversion,
    (list(seconds order by seconds) filter (seconds is not null))[(buyers + 1) // 2] as median_seconds
from users
group by channel
