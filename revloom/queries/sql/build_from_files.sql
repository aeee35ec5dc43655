-- Daily figures of the models when the delivered files take the place of the bronze tables.
with raw_events as (select *, null::timestamp as loaded_at from ${ingest_event_files} where not is_corrupt),
    raw_subscriptions as (select * from ${ingest_subscription_files} where not is_corrupt),
    marketing_spend as (select * from ${load_spend_files} where not is_corrupt),
    currency_rates as (select * from ${load_rate_files} where not is_corrupt)
select event_date, active_users, coalesce(ledger_rows, 0) as ledger_rows,
    coalesce(acquired_users, 0)::bigint as acquired_users, gross_revenue, net_revenue, total_ltv
from ${daily_event_figures}
left join (select date_day as event_date, count(*) as ledger_rows from ${mrr_daily} group by all) using (event_date)
left join (select event_date, sum(new_user_count) as acquired_users from ${cac_by_channel} group by all) using (event_date)
