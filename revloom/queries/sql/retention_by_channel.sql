-- Retention per signup channel and cohort, over whole weeks only.
select channel, date_trunc('week', signup_date)::date as cohort_week, week_number,
    count(distinct s.user_id) as eligible_users,
    count(distinct a.user_id) as retained_users,
    retained_users / eligible_users as retention
from (select *, unnest([0, 1, 2, 3, 4]) as week_number from ${earliest_signups}) s
left join ${daily_active_users} a
    on a.user_id = s.user_id and a.event_date between signup_date + 7 * week_number and signup_date + 7 * week_number + 6
where signup_date + 7 * week_number + 6 <= date '2026-02-10'
group by channel, cohort_week, week_number
