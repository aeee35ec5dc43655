-- The rows and the control total of every model.
select model, layer, row_count, control_total::decimal(24,2) as control_total
from (
    select 'stage_events', 'silver', count(*), null from ${stage_events}
    union all select 'stage_subscriptions', 'silver', count(*), null from ${stage_subscriptions}
    union all select 'stage_marketing_spend', 'silver', count(*), null from ${stage_marketing_spend}
    union all select 'stage_currency_rates', 'silver', count(*), null from ${stage_currency_rates}
    union all select 'amounts_to_euros', 'silver', count(*), sum(amount_in_euros) from ${amounts_to_euros}
    union all select 'users_first_event', 'silver', count(*), null from ${users_first_event}
    union all select 'date_spine', 'silver', count(*), null from ${date_spine}
    union all select 'daily_active_users', 'gold', count(*), null from ${daily_active_users}
    union all select 'daily_revenue_gross', 'gold', count(*), sum(gross_revenue) from ${daily_revenue_gross}
    union all select 'daily_revenue_net', 'gold', count(*), sum(net_revenue) from ${daily_revenue_net}
    union all select 'mrr_daily', 'gold', count(*), null from ${mrr_daily}
    union all select 'weekly_cohort_retention', 'gold', count(*), null from ${weekly_cohort_retention}
    union all select 'cac_by_channel', 'gold', count(*), null from ${cac_by_channel}
    union all select 'ltv_per_user', 'gold', count(*), sum(ltv) from ${ltv_per_user}
    union all select 'ltv_cac_ratio', 'gold', count(*), sum(total_ltv) from ${ltv_cac_ratio}
) as totals (model, layer, row_count, control_total)
