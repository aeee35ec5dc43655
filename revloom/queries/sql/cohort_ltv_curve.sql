-- Lifetime value by days since signup.
select date_trunc('week', signup_date)::date as cohort_week, s.channel, (d.event_date - signup_date)::int as age_days,
    count(*) as users,
    coalesce(sum(ltv), 0)::decimal(18,2) as total_ltv,
    total_ltv::double / users as average_ltv
from ${earliest_signups} s
join ${reporting_days} d on d.event_date >= signup_date
left join ${ltv_per_user} l on l.user_id = s.user_id and l.event_date = d.event_date
group by cohort_week, s.channel, age_days
