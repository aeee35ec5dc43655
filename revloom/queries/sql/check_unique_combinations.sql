-- Business keys on more than one raw row.
with keyed (source_table, key_1, key_2, key_3, key_4, rest) as (
    select 'raw_subscriptions', subscription_id, user_id, status, created_at, [plan_id, price, currency, start_date, end_date]
    from raw_subscriptions
    union all select 'marketing_spend', spend_date, channel, null, null, [spend] from marketing_spend
    union all select 'currency_rates', rate_date, from_currency, to_currency, null, [rate] from currency_rates
)
select * exclude (rest), count(*) as n_records, count(distinct rest) as n_versions
from keyed
group by all
having count(*) > 1
