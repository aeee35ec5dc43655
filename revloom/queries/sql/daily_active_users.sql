-- Each user and active day, with the first one flagged.
select user_id, event_date,
    min(event_date) over (partition by user_id) as first_event_date,
    (event_date = min(event_date) over (partition by user_id))::int as is_new_user
from (select distinct user_id, event_date from ${stage_events})
