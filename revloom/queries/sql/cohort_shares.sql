-- Weekly retention over a relation named events. Whole numbers keep the rounding exact.
with visits as (
    select date_trunc('week', s.event_date)::date as cohort_week, s.user_id, (e.event_date - s.event_date) // 7 as week
    from (select distinct user_id, event_date from events where event_type = 'signup') s
    join (select distinct user_id, event_date from events) e
        on e.user_id = s.user_id and e.event_date between s.event_date and s.event_date + 28
)
select cohort_week,
    ((200 * nullif(count(distinct user_id) filter (week = 0), 0) + count(distinct user_id))
        // (2 * count(distinct user_id)) * 0.01)::decimal(10,2) as week_0,
    ((200 * nullif(count(distinct user_id) filter (week = 1), 0) + count(distinct user_id))
        // (2 * count(distinct user_id)) * 0.01)::decimal(10,2) as week_1,
    ((200 * nullif(count(distinct user_id) filter (week = 2), 0) + count(distinct user_id))
        // (2 * count(distinct user_id)) * 0.01)::decimal(10,2) as week_2,
    ((200 * nullif(count(distinct user_id) filter (week = 3), 0) + count(distinct user_id))
        // (2 * count(distinct user_id)) * 0.01)::decimal(10,2) as week_3,
    ((200 * nullif(count(distinct user_id) filter (week = 4), 0) + count(distinct user_id))
        // (2 * count(distinct user_id)) * 0.01)::decimal(10,2) as week_4
from visits
group by cohort_week
