-- The rate to euros of each currency and day.
select from_currency as currency, rate_date, max(rate) as rate
from ${stage_currency_rates}
where to_currency = 'EUR' and rate is not null and rate_date is not null
group by all
