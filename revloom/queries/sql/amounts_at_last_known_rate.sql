-- Purchases and refunds at the latest rate on or before their day.
with rated as (
    select a.* exclude (rate), r.rate_date, r.rate
    from ${amounts_to_euros} a
    asof left join (select * from ${euro_rates} where currency <> 'EUR') r
        on r.currency = a.currency and a.event_date >= r.rate_date
)
select event_id, user_id, event_type, o_ts, currency, rate_date, rate,
    case when currency = 'EUR' then try_cast(amount::varchar as decimal(12,2))
        else try_cast(round(try_cast(amount::varchar as decimal(12,2))::decimal(24,2)
            * try_cast(rate::varchar as decimal(12,6)), 2) as decimal(12,2)) end as amount_in_euros,
    case when currency = 'EUR' then try_cast(tax::varchar as decimal(12,2))
        else try_cast(round(try_cast(tax::varchar as decimal(12,2))::decimal(24,2)
            * try_cast(rate::varchar as decimal(12,6)), 2) as decimal(12,2)) end as tax_in_euros
from rated
