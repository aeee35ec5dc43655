-- The growth of total lifetime value, split into net revenue and untaxed purchases.
with untaxed as (
    select event_date, count(*) as purchases, sum(amount_in_euros) as amount
    from ${amounts_to_euros}
    where event_type = 'purchase' and amount_in_euros is not null and tax_in_euros is null
    group by all
), days as (
    select event_date,
        coalesce(net_revenue, 0)::decimal(18,2) as net_revenue,
        (coalesce(total_ltv, 0) - coalesce(lag(total_ltv) over (order by event_date), 0))::decimal(18,2) as ltv_growth,
        coalesce(purchases, 0) as untaxed_purchases,
        coalesce(amount, 0)::decimal(18,2) as untaxed_amount
    from ${daily_event_figures} left join untaxed using (event_date)
)
select *, (ltv_growth - net_revenue - untaxed_amount)::decimal(18,2) as unexplained from days
