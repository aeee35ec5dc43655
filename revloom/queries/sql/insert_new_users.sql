-- Each user's first day, the first run that saw them, and whether that run knew the day.
with runs (run_number, first_day, last_day) as (
    values (1, date '2026-01-11', date '2026-01-21'), (2, date '2026-01-21', date '2026-02-10'),
        (3, date '2026-01-01', date '2026-01-11')
), seen as (
    select user_id, run_number, min(event_date) as day
    from ${stage_events} join runs on event_date between first_day and last_day
    group by all
)
select user_id, min(day) as first_event_date, min(run_number) as inserted_run,
    min(day) < arg_min(day, run_number) as was_lowered
from seen
group by user_id
