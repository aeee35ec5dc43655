-- Event ids on more than one staged row.
select event_id, count(*) as n_records, count(distinct user_id) as n_users, count(distinct [event_type]) as n_types,
    min(o_ts) as first_ts, max(o_ts) as last_ts
from ${stage_events}
group by event_id
having count(*) > 1
