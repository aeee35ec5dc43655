-- The days of the reporting period.
select unnest(generate_series(date '2026-01-01', date '2026-02-10', interval 1 day))::date as event_date
