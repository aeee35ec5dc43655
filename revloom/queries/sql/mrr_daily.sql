-- Each subscription record on every calendar day that it covers.
select date_day, subscription_id, user_id, price as mrr_value, status, event_date
from ${stage_subscriptions} join ${date_spine} on date_day between start_date and end_date
