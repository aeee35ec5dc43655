-- Revenue by week, signup channel and currency, with subtotals.
with amounts as (
    select a.* exclude (channel), date_trunc('week', event_date)::date as week_start, coalesce(s.channel, 'unknown') as channel
    from ${amounts_to_euros} a left join ${earliest_signups} s using (user_id)
)
select (3 - grouping(week_start) - grouping(channel) - grouping(currency))::int as depth, week_start, channel, currency,
    count(*) filter (event_type = 'purchase') as purchases,
    count(*) filter (event_type = 'refund') as refunds,
    count(distinct user_id) filter (event_type = 'purchase') as buyers,
    coalesce(sum(amount_in_euros) filter (event_type = 'purchase'), 0)::decimal(18,2) as gross_revenue,
    coalesce(sum(amount_in_euros) filter (event_type = 'refund'), 0)::decimal(18,2) as refunded,
    count(*) - count(amount_in_euros) as unconverted
from amounts
group by rollup (week_start, channel, currency)
having count(*) > 0
