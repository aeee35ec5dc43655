-- The rows of each hourly load against the median of the same hour on the seven days before.
with loads as materialized (
    select load_hour, count(loaded_at) as row_count
    from range(timestamp '2025-12-25', timestamp '2026-02-11', interval 1 hour) hours (load_hour)
    left join raw_events on date_trunc('hour', make_timestamp(epoch_us(loaded_at))) = load_hour
    where load_hour >= (select least(min(make_timestamp(epoch_us(loaded_at)))::date, date '2026-01-01') from raw_events)
    group by all
), compared as (
    select now.load_hour, now.row_count, if(count(past.row_count) >= 3, median(past.row_count), null) as usual_rows
    from loads now left join loads past
        on hour(past.load_hour) = hour(now.load_hour) and now.load_hour::date - past.load_hour::date between 1 and 7
    group by all
)
select *, case
    when usual_rows is null then 'unknown'
    when pow(row_count - usual_rows, 2) <= 16 * greatest(usual_rows, 1) then 'normal'
    when row_count < usual_rows / 2 then 'low'
    when row_count > usual_rows * 2 then 'high'
    else 'normal' end as status
from compared
where load_hour >= date '2026-01-01'
