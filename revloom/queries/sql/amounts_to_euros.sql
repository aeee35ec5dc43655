-- Every staged purchase and refund in euros.
with events as ${stage_events}
select event_id, user_id, amount, channel, tax, currency, event_type, o_ts, event_date, rate,
    amount_in_euros, tax_in_euros
from ${converted_events}
