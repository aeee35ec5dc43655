-- The failures of every declared data test.
with stage_currency_rates as ${stage_currency_rates},
    stage_events as ${stage_events},
    stage_marketing_spend as ${stage_marketing_spend},
    stage_subscriptions as ${stage_subscriptions},
    users_first_event as ${users_first_event},
    daily_active_users as ${daily_active_users},
    ltv_per_user as ${ltv_per_user}
select *, failures = 0 as passed
from (
    select 'stage_currency_rates', 'not_null', 'rate_date', count(*) - count(rate_date) from stage_currency_rates
    union all select 'stage_currency_rates', 'not_null', 'from_currency', count(*) - count(from_currency) from stage_currency_rates
    union all select 'stage_currency_rates', 'not_null', 'to_currency', count(*) - count(to_currency) from stage_currency_rates
    union all select 'stage_events', 'not_null', 'event_id', count(*) - count(event_id) from stage_events
    union all select 'stage_events', 'not_null', 'user_id', count(*) - count(user_id) from stage_events
    union all select 'stage_marketing_spend', 'not_null', 'spend_date', count(*) - count(spend_date) from stage_marketing_spend
    union all select 'stage_marketing_spend', 'not_null', 'channel', count(*) - count(channel) from stage_marketing_spend
    union all select 'stage_marketing_spend', 'not_null', 'spend', count(*) - count(spend) from stage_marketing_spend
    union all select 'stage_subscriptions', 'not_null', 'subscription_id', count(*) - count(subscription_id) from stage_subscriptions
    union all select 'stage_subscriptions', 'not_null', 'user_id', count(*) - count(user_id) from stage_subscriptions
    union all select 'users_first_event', 'not_null', 'user_id', count(*) - count(user_id) from users_first_event
    union all select 'users_first_event', 'not_null', 'first_event_date', count(*) - count(first_event_date) from users_first_event
    union all select 'daily_active_users', 'not_null', 'event_date', count(*) - count(event_date) from daily_active_users
    union all select 'daily_active_users', 'not_null', 'user_id', count(*) - count(user_id) from daily_active_users
    union all select 'ltv_per_user', 'not_null', 'user_id', count(*) - count(user_id) from ltv_per_user
    union all select 'stage_events', 'unique', 'event_id', count(*)
        from (select 1 from stage_events group by event_id having count(*) > 1)
    union all select 'users_first_event', 'unique', 'user_id', count(*)
        from (select 1 from users_first_event group by user_id having count(*) > 1)
    union all select 'stage_marketing_spend', 'unique_combination', 'spend_date,channel', count(*)
        from (select 1 from stage_marketing_spend group by spend_date, channel having count(*) > 1)
    union all select 'stage_subscriptions', 'unique_combination', 'subscription_id,user_id,status,created_at', count(*)
        from (select 1 from stage_subscriptions group by subscription_id, user_id, status, created_at having count(*) > 1)
    union all select 'ltv_per_user', 'unique_combination', 'user_id,event_date', count(*)
        from (select 1 from ltv_per_user group by user_id, event_date having count(*) > 1)
    union all select 'stage_currency_rates', 'equality', '', count(*)
        from (from stage_currency_rates except all from ${stage_currency_rates})
    union all select 'cac_by_channel', 'expression', '', count(*)
        from ${cac_by_channel} where abs(cac::double - spend / new_user_count) >= 0.0001
) as tests (model, test, subject, failures)
