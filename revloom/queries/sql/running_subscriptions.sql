-- The subscriptions that run on each day, by the record that was current then.
select * from (
    select d.event_date as date_day, s.*
    from ${reporting_days} d join ${stage_subscriptions} s on s.event_date <= d.event_date
    qualify row_number() over (partition by d.event_date, subscription_id, user_id order by created_at desc, status) = 1
)
where status = 'active' and date_day between start_date and end_date
