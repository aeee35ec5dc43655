-- The purchases and refunds of a relation named events, at their own day's rate.
with rated as (
    select e.*, r.rate
    from events e left join ${euro_rates} r on r.currency = e.currency and r.rate_date = e.event_date
    where e.event_type in ('purchase', 'refund')
)
select *,
    case when currency = 'EUR' then try_cast(amount::varchar as decimal(12,2))
        else try_cast(round(try_cast(amount::varchar as decimal(12,2))::decimal(24,2)
            * try_cast(rate::varchar as decimal(12,6)), 2) as decimal(12,2)) end as amount_in_euros,
    case when currency = 'EUR' then try_cast(tax::varchar as decimal(12,2))
        else try_cast(round(try_cast(tax::varchar as decimal(12,2))::decimal(24,2)
            * try_cast(rate::varchar as decimal(12,6)), 2) as decimal(12,2)) end as tax_in_euros
from rated
