-- Each day's purchases less tax and refunds.
select event_date as date_day,
    sum(if(event_type = 'purchase', amount_in_euros - tax_in_euros, -amount_in_euros))::decimal(18,2) as net_revenue,
    event_date
from ${amounts_to_euros}
group by event_date
