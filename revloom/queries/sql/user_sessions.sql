-- Runs of a user's events that are at most 30 minutes apart.
with marked as (
    select *, coalesce(o_ts - lag(o_ts) over (partition by user_id order by o_ts) > interval 30 minute, true) as opens
    from ${stage_events}
), numbered as (
    select *, sum(opens::int) over (partition by user_id order by o_ts) as session from marked
)
select user_id, min(o_ts) as session_start, max(o_ts) as session_end, count(*) as event_count,
    count(*) filter (event_type = 'purchase') as purchases,
    first(page order by o_ts, event_id, event_type) as entry_page
from numbered
group by user_id, session
