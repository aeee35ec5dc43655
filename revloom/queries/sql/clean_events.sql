-- The usable events of the period, repeats included.
select * from ${typed_events}
where event_id is not null and user_id is not null and event_date between date '2026-01-01' and date '2026-02-10'
