-- The change in revenue per day and currency at the delivered rates.
with revised as (
    select from_currency as currency, rate_date as event_date, rate as delivered_rate
    from ${delivered_rates}
    where to_currency = 'EUR' and rate is not null
    qualify row_number() over (partition by from_currency, rate_date order by file_id desc, rate desc) = 1
), revalued as (
    select *, coalesce(delivered_rate, rate) as new_rate,
        case when currency = 'EUR' then try_cast(amount::varchar as decimal(12,2))
            else try_cast(round(try_cast(amount::varchar as decimal(12,2))::decimal(24,2)
                * try_cast(new_rate::varchar as decimal(12,6)), 2) as decimal(12,2)) end as new_amount,
        case when currency = 'EUR' then try_cast(tax::varchar as decimal(12,2))
            else try_cast(round(try_cast(tax::varchar as decimal(12,2))::decimal(24,2)
                * try_cast(new_rate::varchar as decimal(12,6)), 2) as decimal(12,2)) end as new_tax
    from ${amounts_to_euros} left join revised using (currency, event_date)
)
select event_date, currency, rate as old_rate, new_rate,
    count(*) filter (new_amount is distinct from amount_in_euros or new_tax is distinct from tax_in_euros) as changed_events,
    (coalesce(sum(new_amount) filter (event_type = 'purchase'), 0)
        - coalesce(sum(amount_in_euros) filter (event_type = 'purchase'), 0))::decimal(18,2) as gross_change,
    (coalesce(sum(if(event_type = 'purchase', new_amount - new_tax, -new_amount)), 0)
        - coalesce(sum(if(event_type = 'purchase', amount_in_euros - tax_in_euros, -amount_in_euros)), 0)
    )::decimal(18,2) as net_change
from revalued
group by event_date, currency, rate, new_rate
having changed_events > 0
