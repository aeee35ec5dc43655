-- Each user's earliest signup.
select user_id, channel, o_ts as signup_ts, event_date as signup_date
from ${stage_events}
where event_type = 'signup'
qualify row_number() over (partition by user_id order by o_ts, event_id) = 1
