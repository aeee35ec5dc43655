-- The days over which subscriptions are spread.
select unnest(generate_series(date '2026-01-02', date '2026-02-09', interval 1 day))::date as date_day
