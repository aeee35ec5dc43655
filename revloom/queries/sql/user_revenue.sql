-- What each purchase and refund adds to lifetime value.
select *,
    coalesce(if(event_type = 'purchase', amount_in_euros - coalesce(tax_in_euros, 0), -amount_in_euros), 0) as revenue
from ${amounts_to_euros}
