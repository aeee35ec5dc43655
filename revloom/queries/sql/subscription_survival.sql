-- The Kaplan-Meier curve of each plan.
with lives as (
    select plan_id, least(end_date, date '2026-02-10') - start_date as duration, end_date <= date '2026-02-10' as has_ended
    from ${merge_subscriptions}
    where start_date between date '2026-01-01' and date '2026-02-10' and end_date >= start_date
), ages as (
    select plan_id, age_days::int as age_days, count(*) as at_risk, count(*) filter (has_ended and age_days = duration) as ended
    from (select *, unnest(generate_series(0, duration)) as age_days from lives)
    group by all
)
select *, product(1 - ended / at_risk) over (partition by plan_id order by age_days) as survival from ages
