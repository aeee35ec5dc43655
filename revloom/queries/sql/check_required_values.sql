-- Null and blank values in the required fields.
with required (source_table, column_name, found) as (
    select 'raw_events', 'event_id', list(event_id) from raw_events
    union all select 'raw_events', 'user_id', list(user_id) from raw_events
    union all select 'raw_events', 'event_time', list(event_time) from raw_events
    union all select 'raw_subscriptions', 'subscription_id', list(subscription_id) from raw_subscriptions
    union all select 'raw_subscriptions', 'user_id', list(user_id) from raw_subscriptions
    union all select 'raw_subscriptions', 'created_at', list(created_at) from raw_subscriptions
    union all select 'marketing_spend', 'spend_date', list(spend_date) from marketing_spend
    union all select 'marketing_spend', 'channel', list(channel) from marketing_spend
    union all select 'marketing_spend', 'spend', list(spend) from marketing_spend
    union all select 'currency_rates', 'rate_date', list(rate_date) from currency_rates
    union all select 'currency_rates', 'from_currency', list(from_currency) from currency_rates
    union all select 'currency_rates', 'to_currency', list(to_currency) from currency_rates
)
select source_table, column_name, coalesce(len(found), 0) as total_rows,
    coalesce(len([text for text in found if text is null]), 0) as null_rows,
    coalesce(len([text for text in found if trim(text, ' ') = '']), 0) as blank_rows,
    null_rows = 0 as passed
from required
