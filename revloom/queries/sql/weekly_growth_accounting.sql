-- Each week's users by whether and when they were active before.
with users as (
    select user_id, list(distinct date_trunc('week', event_date)::date) as weeks from ${stage_events} group by user_id
), states as (
    select week_start, list_contains(weeks, week_start) as active, list_contains(weeks, week_start - 7) as was_active,
        list_min(weeks) = week_start as is_new
    from (select distinct date_trunc('week', event_date)::date as week_start from ${reporting_days}) left join users on true
)
select week_start,
    count(*) filter (active) as active_users,
    count(*) filter (is_new) as new_users,
    count(*) filter (active and was_active) as retained_users,
    count(*) filter (active and not was_active and not is_new) as resurrected_users,
    count(*) filter (was_active and not active) as lapsed_users
from states
group by week_start
