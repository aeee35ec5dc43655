-- Each day's purchases in euros.
select event_date, sum(amount_in_euros)::decimal(18,2) as gross_revenue
from ${amounts_to_euros}
where event_type = 'purchase'
group by event_date
