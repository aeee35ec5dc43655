-- Each user's first active day.
select user_id, min(event_date) as first_event_date from ${stage_events} group by user_id
