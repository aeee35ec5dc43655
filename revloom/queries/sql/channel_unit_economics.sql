-- Value and cost per signed-up user of each channel.
with worth as (
    select s.channel, count(*) as users, sum(ltv) as total_ltv
    from ${earliest_signups} s left join ${closing_ltv} using (user_id)
    group by all
), costs as (
    select channel, sum(try_cast(spend::varchar as decimal(12,2))) as spend from ${cac_by_channel} group by all
), channels as (
    select channel, coalesce(users, 0) as users, coalesce(total_ltv, 0)::decimal(18,2) as total_ltv,
        coalesce(spend, 0)::decimal(18,2) as spend
    from worth full join costs using (channel)
)
select *, total_ltv::double / nullif(users, 0) as average_ltv, spend::double / nullif(users, 0) as cac,
    case when users > 0 then total_ltv::double / nullif(spend, 0)::double end as ltv_to_cac
from channels
