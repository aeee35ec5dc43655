-- Gross revenue per currency on the last seven days, beside that of a week earlier.
with daily as (
    select currency, o_ts::date as day, sum(amount_in_euros) as revenue
    from ${amounts_at_last_known_rate}
    where event_type = 'purchase' and amount_in_euros is not null
    group by all
)
select currency, event_date,
    coalesce(sum(revenue) filter (day = event_date), 0)::decimal(18,2) as actual_revenue,
    coalesce(sum(revenue) filter (day = event_date - 7), 0)::decimal(18,2) as baseline_revenue
from daily join ${reporting_days} on event_date > date '2026-02-03'
group by currency, event_date
having min(day) <= date '2026-02-03'
