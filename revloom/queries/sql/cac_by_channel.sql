-- The cost per new user of each day and channel.
with acquired as (
    select first_event_date as spend_date, channel, count(*) as new_user_count
    from ${users_first_event} join ${earliest_signups} using (user_id)
    group by all
), costs as (
    select spend_date as event_date, channel, new_user_count, greatest(spend, 0) as spend
    from ${stage_marketing_spend} left join acquired using (spend_date, channel)
)
select *,
    try_cast(((try_cast(spend::varchar as decimal(12,2)) * 100)::hugeint * 200 + new_user_count)
        // (2 * new_user_count) * 0.0001::decimal(5,4) as decimal(12,4)) as cac
from costs
