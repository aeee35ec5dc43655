-- The purchases and refunds without a rate to euros, valued by way of a third currency.
with routes as (
    select r.from_currency as currency, r.rate_date as event_date, r.to_currency as via,
        try_cast(round(try_cast(max(r.rate)::varchar as decimal(12,6))::decimal(24,6)
            * try_cast(e.rate::varchar as decimal(12,6)), 6) as decimal(12,6)) as cross_rate
    from ${stage_currency_rates} r join ${euro_rates} e on e.currency = r.to_currency and e.rate_date = r.rate_date
    where r.to_currency <> 'EUR'
    group by r.from_currency, r.rate_date, r.to_currency, e.rate
), chosen as (
    select * from routes where cross_rate is not null
    qualify row_number() over (partition by currency, event_date order by via) = 1
), valued as (
    select event_date, currency, via, cross_rate, event_type,
        try_cast(round(try_cast(amount::varchar as decimal(12,2))::decimal(24,2) * cross_rate, 2) as decimal(12,2)) as paid,
        try_cast(round(try_cast(tax::varchar as decimal(12,2))::decimal(24,2) * cross_rate, 2) as decimal(12,2)) as taxed
    from ${amounts_to_euros} left join chosen using (currency, event_date)
    where rate is null and currency <> 'EUR'
)
select event_date, currency, via, cross_rate::double as cross_rate, count(*) as events,
    sum(paid) filter (event_type = 'purchase')::decimal(18,2) as gross_revenue,
    sum(if(event_type = 'purchase', paid - taxed, -paid))::decimal(18,2) as net_revenue
from valued
group by all
