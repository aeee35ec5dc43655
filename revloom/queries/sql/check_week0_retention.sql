-- Week 0 of the retention table beside a recount.
with events as ${stage_events}, recount as (
    select date_trunc('week', s.event_date)::date as cohort_week,
        count(distinct s.user_id) as cohort_size, count(distinct e.user_id) as retained_users
    from (select distinct user_id, event_date from events where event_type = 'signup') s
    left join (select distinct user_id, event_date from events) e
        on e.user_id = s.user_id and e.event_date between s.event_date and s.event_date + 6
    group by all
)
select cohort_week, cohort_size, retained_users, week_0 as model_week_0,
    (retained_users / cohort_size)::decimal(10,4) as expected_week_0,
    abs(expected_week_0 - week_0)::decimal(10,4) as diff,
    diff > 0.01 as failed
from ${weekly_cohort_retention} join recount using (cohort_week)
