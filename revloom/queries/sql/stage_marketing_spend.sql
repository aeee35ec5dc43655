-- The largest spend figure of each day and channel.
select spend_date, channel, max(spend) as spend, date '2026-02-11' as event_date
from ${typed_spend}
group by spend_date, channel
