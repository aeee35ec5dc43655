-- Buyers in ten equal groups by falling lifetime value.
with ranked as (
    select ltv, (1 + 10 * (row_number() over (order by ltv desc, user_id) - 1) // count(*) over ())::int as decile
    from ${closing_ltv}
)
select decile, count(*) as users, min(ltv) as min_ltv, max(ltv) as max_ltv, sum(ltv)::decimal(18,2) as total_ltv,
    sum(ltv)::double / nullif(sum(sum(ltv)) over (), 0)::double as share
from ranked
group by decile
