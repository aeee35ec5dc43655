-- Raw events by load day and by what staging does with them.
with judged as (
    select loaded_at::date as load_date, case
        when event_id is null then 'no_event_id'
        when user_id is null then 'no_user_id'
        when o_ts is null then 'bad_time'
        when event_date not between date '2026-01-01' and date '2026-02-10' then 'outside_window'
        when row_number() over (partition by event_id, user_id, event_type, o_ts order by loaded_at) = 1 then 'kept'
        else 'repeat' end as outcome
    from ${typed_events}
)
select load_date, outcome, count(*) as row_count from judged group by all
