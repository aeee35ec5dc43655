-- Each channel's lifetime value over its cost per user.
with totals as (
    select event_date, channel, sum(ltv)::decimal(22,4) as total_ltv from ${ltv_per_user} group by all
)
select event_date, channel, total_ltv, cac,
    (sign(total_ltv) * (((abs(total_ltv) * 10000)::hugeint * 200 + (cac * 10000)::hugeint)
        // nullif(2 * (cac * 10000)::hugeint, 0)) * 0.01)::decimal(24,2) as ltv_cac_ratio
from totals left join ${cac_by_channel} using (event_date, channel)
